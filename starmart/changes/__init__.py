"""Incremental table updates and change tracking."""
