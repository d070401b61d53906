"""Custom exceptions raised by starmart jobs."""

from pyspark.sql import DataFrame


class StarmartError(Exception):
    """Base class for all starmart exceptions."""


class SchemaError(StarmartError):
    """A table or catalog does not match the required schema. Not retryable."""


class FeedError(StarmartError):
    """The feed returned no usable responses. ``rejected`` lists every response with its verdict."""

    def __init__(self, message: str, rejected: DataFrame):
        super().__init__(message)
        self.rejected = rejected


class LoadError(StarmartError):
    """A table does not contain the rows that were written to it. A retry may succeed."""


class AuditError(StarmartError):
    """A stored mart is inconsistent with its dimensions or staging. Rebuild the mart to fix it."""


class ConvergenceError(StarmartError):
    """An iterative job hit its iteration limit before converging to the requested tolerance."""
