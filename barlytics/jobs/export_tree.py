"""Export a fully grown regression tree as a table, so its rules can be inspected or reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.preprocess import Preprocessor
from barlytics.models.trees.exact import build_node_table
from barlytics.operators.features import get_labelled_bars
from barlytics.sources.scratch import materialize
from barlytics.sources.tables import DateRange, clean_bars_in_period


def build_exact_tree_nodes(source: DataFrame, period: DateRange) -> DataFrame:
    """Fit a tree that predicts the period's closing prices from imputed, unscaled inputs, and return its nodes.

    ``node_path`` is ``T`` for the root, plus ``L`` or ``R`` per level. ``n_rows`` and ``mean_close`` describe the
    node's bars. Bars go left if the feature named by ``input_name`` is at most ``threshold``; both are null for leaves.
    """
    bars = materialize(
        get_labelled_bars(clean_bars_in_period(source, period)), "training-bars"
    )
    imputer = Preprocessor.fit(bars).without_scaling()
    nodes = build_node_table(imputer.transform(bars), imputer.usable_outputs)
    input_name = F.lit(list(imputer.usable_inputs)).cast("array<string>")[
        F.col("feature")
    ]
    export_df = nodes.select("path", "n_rows", "value", input_name, "threshold")
    return export_df.toDF(
        "node_path", "n_rows", "mean_close", "input_name", "threshold"
    )
