"""Data quality checks and corrections for staged reports."""
