"""Data sources and sinks: HTTP feeds, folders, Spark catalogs, databases and CSV files."""
