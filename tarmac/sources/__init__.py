"""Data sources and storage: export files, the bronze layer and Parquet tables."""
