"""Migration statistics on Spark: feed ingest, a data lake, a star schema and insight reports."""

__version__ = "0.1.0"
