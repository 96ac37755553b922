"""Input tables and schemas, saved API pages, and Parquet output tables."""
