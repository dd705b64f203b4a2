"""Predefined queries. Each takes (spark, data_dir), where `data_dir` holds tables exported as NAME.parquet.

Reports are read-only. Jobs run end to end in a new sandbox under `spark.checkpoint.dir` and return their result. The
sandbox is seeded from the exported tables, which are never modified. Where a result can be expressed in SQL, a constant
next to the query holds the DuckDB reference SQL that the tests compare it against.
"""
