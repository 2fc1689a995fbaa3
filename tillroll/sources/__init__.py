"""Sources: Parquet tables, CSV exports, relational databases (JDBC) and REST endpoints."""
