"""Reading sources and storing tables: declared schemas, Parquet, the catalog."""
