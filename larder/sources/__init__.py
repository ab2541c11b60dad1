"""Reading and writing tables (Parquet, JDBC) and saved models."""
