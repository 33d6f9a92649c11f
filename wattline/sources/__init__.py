"""Data sources and sinks: the raw archive, Parquet tables and relational databases."""
