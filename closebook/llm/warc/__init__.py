"""WARC (ISO 28500) web archive support: the record format, a Spark data source, and page archiving."""
