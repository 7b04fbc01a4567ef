"""Readers and writers: typed table loading, dump-text loading, JDBC reads, table publishing."""
