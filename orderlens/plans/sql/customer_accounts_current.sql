SELECT * FROM customer_accounts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
