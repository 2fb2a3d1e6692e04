"""K-nearest-neighbour (KNN) regression: predict the mean label of the most similar training bars."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.neighbours import NeighbourIndex
from barlytics.schema import LABEL, PREDICTED, SYMBOL, TRADE_DATE
from barlytics.sources.folders import HadoopPath


@dataclass(frozen=True)
class KNNParams:
    """Hyperparameters for KNN regression.

    ``same_symbol`` restricts the search to bars with the same symbol. A ``slack`` above 1 trades accuracy for speed:
    the farthest neighbour may be up to ``slack`` times as far away as in an exact search.
    """

    k: int = 5
    same_symbol: bool = False
    slack: float = 1.0


@dataclass(frozen=True)
class NeighbourModel:
    """A KNN regression model backed by an ``index`` of ``n_rows`` training rows, using Euclidean distance.

    Ties are broken by ascending date, then symbol, or by the smaller label if those columns are absent.
    """

    index: NeighbourIndex
    n_rows: int
    slack: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        settings: KNNParams = KNNParams(),
    ) -> "NeighbourModel":
        """Build a neighbour index over the labelled training rows."""
        payload_cols = [
            name for name in (TRADE_DATE, SYMBOL, LABEL) if name in train_df.columns
        ]
        index = NeighbourIndex.build(
            train_df,
            feature_cols,
            settings.k,
            payload_cols,
            SYMBOL if settings.same_symbol else None,
        )
        return cls(index, train_df.count(), settings.slack)

    def with_neighbours(
        self, df: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``predicted`` and the ``neighbours`` used to compute it."""
        label_sum = F.aggregate(
            F.col("neighbours")[LABEL], F.lit(0.0), lambda acc, label: acc + label
        )
        neighbours_df = self.index.search(df, self.slack, keep_cols)
        return neighbours_df.withColumn(
            PREDICTED, F.try_divide(label_sum, F.size("neighbours"))
        )

    def with_farthest_distance(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and the k-th neighbour's ``distance``. Both are null with fewer than k neighbours."""
        farthest = F.try_element_at("neighbours", F.lit(self.index.k))
        new_cols = {
            PREDICTED: F.when(farthest.isNotNull(), F.col(PREDICTED)),
            "distance": F.sqrt(farthest["squared_distance"]),
        }
        return self.with_neighbours(df).withColumns(new_cols).drop("neighbours")

    def transform(
        self, df: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the ``predicted`` column, keeping all input columns or only ``keep_cols`` if given."""
        return self.with_neighbours(df, keep_cols).drop("neighbours")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index and settings to a directory that must not already exist."""
        self.index.save(f"{path}/index")
        HadoopPath(spark, f"{path}/settings.json").write_json(
            {"n_rows": self.n_rows, "slack": self.slack}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourModel":
        """Load a model written by :meth:`save`."""
        return cls(
            NeighbourIndex.load(spark, f"{path}/index"),
            **HadoopPath(spark, f"{path}/settings.json").read_json(),
        )
