"""Feed ingestion: response parsing, staging and data quality checks."""
