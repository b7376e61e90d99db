"""Writers for Parquet tables, their views, and CSV exports."""
