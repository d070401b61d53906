"""Spark jobs that turn JSON feeds of daily regional case counts into a star schema."""

__version__ = "0.1.0"
