"""Benchmark questions found in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units of measure become typed
placeholders, other words lose case and outer punctuation. Windows of template words are
hashed and joined to the windows of the benchmark. A window with fewer than ``PLAIN_WORDS`` words
that are no placeholders says little about a question, so its own words must match instead. In a
stretch that matches, a value that stays the same in the question must also stay the same in the
document; different values may become equal, as small numbers often do. A stretch that breaks this
rule still counts as far as its values are those of the question, as in a copy with one number
changed. Everything is done with Spark SQL functions.

Questions shorter than the window are matched as a whole; below ``SHORTEST`` words, only their own
words match them. Null and empty texts match nothing, and repeated rows give one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.expressions import bind
from orderlens.llm.storage import stored

WINDOW = 8
SHORTEST = 5
PLAIN_WORDS = 3
PLACEHOLDERS = ("<number>", "<name>", "<unit>")
UNITS = ("mm cm m km g kg mg t ml cl l s min h hz w kw v pa mph kmh km/h in ft yd mi oz lb gal "
         "meters metres miles feet inches grams kilograms pounds liters litres hours minutes "
         "seconds days weeks months years dollars euros cents percent degrees").split()


def words_of(text: str) -> Column:
    """The text's words, in order."""
    blank = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"^[ \t\n\x0B\f\r]+", "")
    return F.filter(F.split(blank, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def plain_word(word: Column) -> Column:
    """The word in lower case without outer punctuation."""
    return F.lower(F.btrim(word, F.lit(".,;:!?\"'()[]")))


def template_words(words: Column, plain: Column) -> Column:
    """Each word's template: a placeholder, or the word in lower case without punctuation.

    A name is a capitalised word that does not begin a sentence.
    """
    def template(word: Column, i: Column, plain: Column) -> Column:
        before = F.get(words, i - 1)
        opens = (i == 0) | F.right(before, F.lit(1)).isin(".", "!", "?", ":", "|")
        return F.when(word.rlike("[0-9]"), "<number>").when(
            capitalised(word) & ~opens, "<name>").when(plain.isin(UNITS), "<unit>").otherwise(plain)

    return F.transform(words, lambda word, i: template(word, i, F.get(plain, i)))


def capitalised(word: Column) -> Column:
    return word.between("A", "[") & F.substring(word, 2, 1).between("a", "{")


def plain_words(words: Column) -> Column:
    return F.transform(words, lambda word: plain_word(word))


def templates(words: Column) -> Column:
    return bind(plain_words(words), lambda plain: template_words(words, plain))


def with_templates(words: Column) -> Column:
    """The plain words and the template words of a text."""
    return bind(plain_words(words), lambda plain: F.struct(
        plain.alias("plain"), template_words(words, plain).alias("template")))


def windows(words: Column, length: int) -> Column:
    """Hashes of every run of ``length`` words, in order."""
    def runs(hashes: Column) -> Column:
        last = F.size(hashes) - length
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(F.slice(hashes, i + 1, F.lit(length)))))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), runs)


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, item_at, part, hash): the windows of questions, by templates or by plain words."""
    enough = PLAIN_WORDS if length >= SHORTEST else length + 1
    telling = F.filter(F.slice("template", F.col("item_at") + 1, F.lit(length)),
                       lambda w: ~w.isin(*PLACEHOLDERS))
    by_template = F.size(telling) >= enough
    return items.where(F.col("length") == length).select(
        "item_id", F.col("item.template").alias("template"), windows(F.col("item.plain"), length).alias("own"),
        F.posexplode(windows(F.col("item.template"), length)).alias("item_at", "hash")).select(
        "item_id", "item_at", F.when(by_template, "template").otherwise("plain").alias("part"),
        F.when(by_template, F.col("hash")).otherwise(F.get("own", F.col("item_at"))).alias("hash")).distinct()


def longest_run(at: Column, slots: Column, length: Column) -> Column:
    """Words of the longest run of matching windows that counts; null if there is none.

    ``at`` has the places of the windows in order. ``slots`` has the place of every placeholder with
    the value asked for and the one found.
    """
    gaps = F.filter(at, lambda x, i: (i == 0) | (x - F.get(at, i - 1) > length))
    inside = F.filter(slots, lambda s: F.exists(at, lambda x: s["at"].between(x, x + length - 1)))

    def changed(slots: Column) -> Column:
        """Places at which a run must end because its values contradict each other."""
        asked = F.array_distinct(F.transform(slots, lambda s: F.struct(s["kind"], s["asked"])))
        pairs = F.array_distinct(F.transform(slots, lambda s: F.struct(s["kind"], s["asked"], s["found"])))
        other = F.filter(slots, lambda s: s["asked"] != s["found"])
        return F.when(F.size(asked) == F.size(pairs), F.slice(F.transform(slots, lambda s: s["at"]), 1, 0)
                      ).otherwise(F.transform(other, lambda s: s["at"]))

    def words(x: Column, ends: Column) -> Column:
        last = F.array_max(F.filter(ends, lambda e: e < x + length))
        start = F.greatest(F.array_max(F.filter(gaps, lambda g: g <= x)), last + 1)
        return F.when(start <= x, x + length - start)

    return bind(bind(inside, changed), lambda ends: F.array_max(F.transform(at, lambda x: words(x, ends))))


def leaked_questions(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, item_id, words): each question found in a document, once.

    ``words`` is the length of the longest run that matches.
    """
    items = benchmark.select("item_id", words_of("text").alias("item_words")).where(
        F.size("item_words") > 0).distinct()
    items = stored(items.select("*", with_templates(F.col("item_words")).alias("item"),
                                F.least(F.size("item_words"), F.lit(window)).alias("length")),
                   "decontamination")
    # A capitalised first word is a name wherever the question does not begin a sentence.
    as_name = F.struct(F.col("item.plain").alias("plain"), F.transform(
        "item.template", lambda w, i: F.when(i == 0, "<name>").otherwise(w)).alias("template"))
    inside = items.where(capitalised(F.get("item_words", F.lit(0)))).withColumn("item", as_name)
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hits = []
    for k in lengths:
        wanted = stored(item_windows(items.unionByName(inside), k), "decontamination")
        parts = {r["part"] for r in wanted.select("part").distinct().collect()}
        # Texts are only read by their plain words if a question asks for it.
        found = [keyed.select(
            "doc_id", "text_hash", F.posexplode(windows(bind(words_of("text"), read), k))
        ).toDF("doc_id", "text_hash", "doc_at", "hash").join(wanted.where(F.col("part") == part), "hash")
            for part, read in (("template", templates), ("plain", plain_words)) if part in parts]
        hits.append(reduce(DataFrame.unionByName, found).groupBy(
            "doc_id", "text_hash", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")
        ).agg(F.array_sort(F.collect_set("item_at")).alias("at")))
    if not hits:
        return keyed.where("false").select(
            "doc_id", "text_hash", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("words"))
    stretches = hits[0]
    for more in hits[1:]:
        stretches = stretches.unionByName(more)
    stretches = stored(stretches, "decontamination")

    same = stretches["doc_id"].eqNullSafe(keyed["doc_id"]) & (
        stretches["text_hash"] == keyed["text_hash"])
    aligned = stretches.join(keyed, same).select(
        stretches["doc_id"], stretches["text_hash"], "item_id", "shift", "at",
        words_of("text").alias("doc_words")).join(items, "item_id")
    slots = bind(F.col("doc_words"), lambda doc_words: F.filter(
        F.transform(
            F.sequence(F.array_min("at"), F.array_max("at") + F.col("length") - 1),
            lambda i: F.struct(
                i.alias("at"), F.get("item.template", i).alias("kind"),
                F.get("item.plain", i).alias("asked"),
                plain_word(F.get(doc_words, (i + F.col("shift")).cast("int"))).alias("found"))),
        lambda s: s["kind"].isin(*PLACEHOLDERS)))
    return aligned.withColumn("slots", slots).select(
        "doc_id", "text_hash", "item_id",
        longest_run(F.col("at"), F.col("slots"), F.col("length")).alias("words")).where(
        "words is not null").groupBy("doc_id", "text_hash", "item_id").agg(F.max("words").alias("words"))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, columns unchanged."""
    leaked = stored(leaked_questions(docs, benchmark).select(
        F.col("doc_id").alias("_id"), "text_hash").distinct(), "decontamination")
    same = docs["doc_id"].eqNullSafe(leaked["_id"]) & (
        F.xxhash64(docs["text"]) == leaked["text_hash"])
    return docs.join(leaked, same, "left_anti")


def document_leaks(spark, base_dir: str) -> DataFrame:
    """Every (document, benchmark question) pair found; documents without one do not appear."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return leaked_questions(docs, benchmark).select("doc_id", "item_id", "words").distinct()
