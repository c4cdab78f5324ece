"""Data quality audits for the loaded tables."""
