"""Predefined queries over a folder of feeds, each a function ``(spark, data_dir) -> DataFrame``.

Queries that write data use a new folder under ``spark.checkpoint.dir`` and return the data read back from
it. For a persistent lake or warehouse, use `statmart.plans` or the command line instead.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as an independent check.
"""
