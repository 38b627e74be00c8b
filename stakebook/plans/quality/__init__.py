"""Data-quality checks on archives, fields, keys and filings."""
