"""Data sources: Parquet tables, ZIP archives, raw text, existing processed files and directory listing pages."""
