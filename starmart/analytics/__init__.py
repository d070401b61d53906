"""Epidemiological reports: trends, rankings, outbreaks, geography and approximate aggregates."""
