"""The interface and exception shared by all model families."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class FitError(ValueError):
    """Raised when a model cannot be fitted, for example because the training data is empty."""


class Model(Protocol):
    """A fitted regression model."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that must not already exist."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a model written by :meth:`save`."""
