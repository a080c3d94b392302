"""Input sources: Parquet tables, catalog tables, delivered text files and remote databases."""
