"""A pretrained byte-level prediction by partial matching (PPM) model, with escape method D and symbol exclusion.

Each byte is predicted from the longest context seen in training. If it never followed that context, the model codes
an escape and backs off to the next shorter context, excluding the bytes the escape ruled out (Cleary and Witten 1984;
Howard 1993). After the empty context, it falls back to a uniform distribution over the remaining bytes.

The context trie is stored as two distributed tables. Any symbol that follows a context also follows its suffix, so
the excluded symbols depend only on the node being escaped from. Each node therefore stores a single factor covering
both escape and exclusion.
"""

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import ranges
from barlytics.llm.likelihood import EventReader, count_events
from barlytics.llm.tables import checkpoint_table
from barlytics.llm.texts import byte_windows, encode_with_markers
from barlytics.operators.joins import lookup_join

DEFAULT_ORDER = 5
MAX_ORDER = 6

# This byte never occurs in UTF-8. It left-pads the initial context and serves as the end-of-text symbol.
_BOUNDARY = b"\xff"
_N_SYMBOLS = 256
_NODE_KEY = ["depth", "context"]


@dataclass(frozen=True)
class PpmModel:
    """A context trie. Each node's ``context`` packs ``depth`` bytes little-endian, so a right shift gives its suffix.

    ``edges`` holds the ``count`` and ``log_prob`` of each ``symbol`` seen at a node. ``nodes`` holds ``log_escape``:
    the log10 ratio of the escape probability to the suffix's probability mass remaining after exclusion.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @property
    def read_events(self) -> EventReader:
        """A reader that lowercases ASCII, normalizes whitespace, and emits one event per byte plus end-of-text."""
        return partial(_extract_byte_events, order=self.order)

    @property
    def seen(self) -> DataFrame:
        """The events seen in training at the full context order, which need no escape."""
        key = F.shiftleft("symbol", 8 * self.order) + F.col("context")
        return self.edges.filter(F.col("depth") == self.order).select(
            key.alias("key"), "count", "log_prob"
        )

    def price_unseen(self, keys: DataFrame) -> DataFrame:
        """Compute log probabilities of unseen events by escaping to the longest context that has the symbol."""
        path = lookup_join(
            lookup_join(
                _expand_context_suffixes(keys, self.order),
                self.edges,
                [*_NODE_KEY, "symbol"],
            ),
            self.nodes,
            _NODE_KEY,
        )
        has_symbol = F.col("log_prob").isNotNull()
        escape_log_prob = F.coalesce(
            F.sum(F.when(~has_symbol, F.col("log_escape"))), F.lit(0.0)
        )
        symbol_log_prob = F.coalesce(
            F.max_by("log_prob", F.when(has_symbol, F.col("depth"))),
            F.lit(-log10(_N_SYMBOLS)),
        )
        return path.groupBy("key").agg(
            (escape_log_prob + symbol_log_prob).alias("log_prob")
        )


def fit_ppm(docs: DataFrame, order: int = DEFAULT_ORDER) -> PpmModel:
    """Build an unpruned trie of all contexts of up to ``order`` bytes across all rows.

    Null text is treated as empty. With empty input, every byte has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    events = count_events(docs, partial(_extract_byte_events, order=order))
    counts = (
        _expand_context_suffixes(events, order)
        .groupBy(*_NODE_KEY, "symbol")
        .agg(F.sum("count").alias("count"))
    )
    # Method D assigns half of each symbol's first count to the escape. Each node has at most 256 edges.
    weighted = counts.selectExpr(
        "*",
        "2 * count - 1 AS weight",
        "2 * sum(count) OVER (PARTITION BY depth, context) AS mass",
    )
    edges = checkpoint_table(
        weighted.withColumn("log_prob", F.log10(F.col("weight") / F.col("mass"))),
        "trie-edges",
    )

    suffix_edges = edges.selectExpr(
        "depth + 1 AS depth",
        "context AS suffix",
        "symbol",
        "weight AS suffix_weight",
        "mass AS suffix_mass",
    )
    suffix_mass = F.coalesce(F.max("suffix_mass"), F.lit(_N_SYMBOLS))
    remaining_mass = F.greatest(
        suffix_mass - F.sum(F.coalesce("suffix_weight", F.lit(1))), F.lit(1)
    )
    nodes = (
        edges.withColumn("suffix", F.shiftright("context", 8))
        .join(suffix_edges, ["depth", "suffix", "symbol"], "left")
        .groupBy(*_NODE_KEY)
        .agg(
            F.log10(F.count("*") / F.max("mass") * suffix_mass / remaining_mass).alias(
                "log_escape"
            )
        )
    )
    return PpmModel(
        order, edges.drop("weight", "mass"), checkpoint_table(nodes, "trie-nodes")
    )


def _expand_context_suffixes(events: DataFrame, order: int) -> DataFrame:
    """Explode each event into one row per depth, with its symbol and the last ``depth`` bytes of its context."""
    context = F.expr(f"shiftright(key % {1 << 8 * order}, 8 * ({order} - depth))")
    return events.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns({"context": context, "symbol": F.shiftright("key", 8 * order)})


def _extract_byte_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    data, bounds = encode_with_markers(
        pc.binary_join(words, " "), _BOUNDARY * order, _BOUNDARY
    )
    is_event = np.ones(len(data), bool)
    is_event[ranges(bounds[1:] - order, np.full(len(texts), order))] = False
    keys = (byte_windows(data, "<i8") & ((1 << 8 * (order + 1)) - 1))[is_event]
    return keys, bounds - order * np.arange(len(bounds))
