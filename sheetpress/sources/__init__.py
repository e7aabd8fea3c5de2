"""Data sources: Parquet tables, folders of files, and binary workbook and PDF content."""
