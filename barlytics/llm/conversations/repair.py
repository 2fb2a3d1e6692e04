"""Detect faults in chat transcripts and find the minimum-cost edits that make each one well formed.

A well-formed conversation is empty, or has an optional system turn followed by one or more user-assistant exchanges.

Turns are sorted without their text and split into bounded-length segments, so a conversation of any size is
distributed across tasks. Each segment is encoded as one letter per turn and parsed from every possible entry state.
Only path states, costs and ranks are grouped by conversation to select one path per segment. Text is not carried
through these stages: it is joined back by digest, in one shuffle that the report does not need.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barlytics.llm.conversations import grammar
from barlytics.llm.conversations.grammar import DELETE, INSERT, KEEP, EditCosts
from barlytics.llm.tables import shuffle_cleanup, checkpoint_table
from barlytics.operators.joins import lookup_join
from barlytics.operators.numbering import assign_global_row_numbers
from barlytics.sources.scratch import ScratchScope

SEGMENT_TURNS = 16_384
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_REPAIR_PATHS_TYPE = "array<struct<entry: int, exit: int, cost: long, rank: int, audit: string, roles: string>>"
_SEGMENT_CACHE_SIZE = 256
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class RepairResult:
    """A ``report`` with one row per ``conv_id``, and the repaired ``turns``.

    The report counts the ``gaps`` in the turn numbers, the turns with each of the ``FAULTS``, and the ``illegal``
    pairs of adjacent roles. ``audit`` lists the edits in order by initial (Keep, Rerole, Delete, Insert), and
    ``cost`` is their total cost. A repaired turn has ``conv_id``, ``position`` (zero-based), ``role``, ``text``,
    ``edit``, and its original ``turn`` (null if it was inserted).
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    stretch_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Repair every conversation in a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn gets the first fault that applies: ``blank`` if it is only whitespace, ``duplicate`` if its role and text
    appear earlier in the conversation, or ``truncated`` if it does not end a sentence. Blank and duplicate turns are
    always deleted. Roles are matched by initial. Inserted turns have empty text. Cost ties are broken by the
    lexicographically smallest audit string.

    Turns are ordered by turn number (nulls first), then role and text; a repeated row is a duplicate. A null role or
    text is treated as empty, and turns with a null ``conv_id`` form one conversation. ``gaps`` is null if it overflows
    64 bits. Other columns are ignored, and empty input gives two empty tables. ``turns_df`` is read up to three times.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized_df = turns_df.select(
        "conv_id", F.col("turn").cast("long"), role, text
    ).withColumn("content", _content_digest())
    with ScratchScope() as scratch:
        ordered_df = _order_turns(normalized_df)
        scratch.keep_newest()
    with ScratchScope() as scratch:
        segments_df = checkpoint_table(
            _with_best_repair_path(
                _build_segments(_flag_faults(ordered_df), stretch_turns), costs
            ),
            "repairs",
        )
        scratch.keep_newest()
    return RepairResult(
        _build_report(segments_df),
        _apply_edits(_extract_edits(segments_df), ordered_df, normalized_df),
    )


def _content_digest() -> Column:
    """Hash ``conv_id``, ``role`` and ``text``, so duplicate turns within a conversation share a digest."""
    conv_id = F.col("conv_id").cast("string")
    content = F.concat_ws(
        ":",
        F.coalesce(F.length(conv_id), F.lit(-1)),
        conv_id,
        F.length("role"),
        "role",
        "text",
    )
    return F.unhex(F.left(F.sha2(content, 256), F.lit(2 * _DIGEST_BYTES)))


def _order_turns(normalized_df: DataFrame) -> DataFrame:
    """Return each turn's global row ``number``, role ``initial`` and last non-whitespace character (``ending``).

    Text is included in the sort only as a tiebreaker for distinct turns that share a turn number.
    """
    keys = ["conv_id", "turn"]
    content_hash = F.xxhash64("role", "text")
    ties_df = (
        normalized_df.groupBy(*keys)
        .agg((F.min(content_hash) != F.max(content_hash)).alias("is_tied"))
        .where("is_tied")
    )
    initial = F.left("role", F.lit(1))
    annotated_df = lookup_join(
        normalized_df, checkpoint_table(ties_df, "tied-turns"), keys
    ).select(
        *keys,
        "content",
        F.when(initial.isin(*"sua"), initial)
        .otherwise(grammar.OTHER_ROLE)
        .alias("initial"),
        F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("ending"),
        F.when(F.col("is_tied"), F.struct("role", "text")).alias("tie_break"),
    )
    sort_keys = [
        F.col("conv_id"),
        F.col("turn").isNotNull(),
        F.col("turn"),
        F.col("tie_break"),
    ]
    with shuffle_cleanup(normalized_df.sparkSession):
        numbered_df, _ = assign_global_row_numbers(
            checkpoint_table(annotated_df, "marked-turns"), sort_keys
        )
    return numbered_df.select("row.*", "number").drop("tie_break")


def _flag_faults(ordered_df: DataFrame) -> DataFrame:
    """Flag each turn with the first ``fault`` that applies, or null if none does."""
    counts_df = ordered_df.groupBy("content").agg(
        F.min("number").alias("original"), F.count("*").alias("copies")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("number") > F.col("original"), "duplicate")
        .when(~F.col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )
    joined_df = lookup_join(
        ordered_df, counts_df.where("copies > 1").hint("merge"), ["content"]
    )
    return joined_df.select(
        "conv_id", "turn", "number", "initial", fault.alias("fault")
    )


def _build_segments(turns_df: DataFrame, stretch_turns: int) -> DataFrame:
    """Return one row per segment, with its parser input (``letters``), counts and first turn's ``number``."""
    letter = F.when(F.col("fault").isNull(), F.col("initial")).when(
        F.col("fault") == "truncated", F.upper("initial")
    )
    encoded_df = turns_df.withColumn("letter", letter.otherwise(grammar.UNUSABLE))
    segments_df = encoded_df.groupBy(
        "conv_id", F.expr(f"number div {stretch_turns}").alias("stretch")
    ).agg(
        F.min("number").alias("number"),
        F.sort_array(F.collect_list(F.struct("number", "initial", "letter"))).alias(
            "turns"
        ),
        F.min("turn").alias("min_turn"),
        F.max("turn").alias("max_turn"),
        F.size(F.collect_set("turn")).alias("n_numbers"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
    )
    string_cols = {
        "initials": F.array_join("turns.initial", ""),
        "letters": F.array_join("turns.letter", ""),
    }
    window = _segment_window()
    initials = F.concat_ws(
        "", F.lag(F.right("initials", F.lit(1))).over(window), "initials"
    )
    overlaps_previous = F.coalesce(
        F.lag("max_turn").over(window) == F.col("min_turn"), F.lit(False)
    )
    boundary_cols = {
        "illegal": F.regexp_count(initials, F.lit("(?!su|ua|au).(?=.)")),
        "n_numbers": F.col("n_numbers") - overlaps_previous.cast("int"),
        "is_first": F.lag("number").over(window).isNull(),
        "is_last": F.lead("number").over(window).isNull(),
    }
    return (
        segments_df.withColumns(string_cols)
        .withColumns(boundary_cols)
        .drop("turns", "initials", "stretch")
    )


def _with_best_repair_path(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``cost``, ``audit`` and ``roles`` from the best repair of its conversation."""
    paths_type = to_arrow_type(DataType.fromDDL(_REPAIR_PATHS_TYPE))

    @F.arrow_udf(_REPAIR_PATHS_TYPE)
    def parse_segments(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_paths = lru_cache(_SEGMENT_CACHE_SIZE)(
            grammar.SegmentParser(costs).passages
        )
        for columns in batches:
            yield pa.array(
                map(get_paths, *(column.to_pylist() for column in columns)), paths_type
            )

    @F.arrow_udf("array<int>")
    def select_paths(conversations: pa.Array) -> pa.Array:
        return pa.array(
            map(grammar.best_route, conversations.to_pylist()), pa.list_(pa.int32())
        )

    parsed_df = segments_df.repartition("number").withColumn(
        "passages", parse_segments("letters", "is_first", "is_last")
    )
    paths_df = checkpoint_table(parsed_df.drop("letters"), "passages")
    candidates = F.transform(
        "passages", lambda path: path.dropFields("audit", "roles")
    ).alias("options")
    grouped_df = paths_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("number", candidates))).alias("stretches")
    )
    choices = F.arrays_zip(
        F.col("stretches.number").alias("number"),
        select_paths("stretches.options").alias("choice"),
    )
    joined_df = paths_df.join(
        grouped_df.select(F.inline(choices)).hint("shuffle_hash"), "number"
    )
    best_path = F.col("passages")[F.col("choice")]
    return joined_df.withColumns(
        {name: best_path[name] for name in ("cost", "audit", "roles")}
    ).drop("passages")


def _build_report(segments_df: DataFrame) -> DataFrame:
    span = F.max("max_turn").cast("decimal(20, 0)") - F.min("min_turn") + 1
    audits = F.sort_array(F.collect_list(F.struct("number", "audit")))["audit"]
    return segments_df.groupBy("conv_id").agg(
        (F.coalesce(span, F.lit(0)) - F.sum("n_numbers"))
        .try_cast("long")
        .alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
        F.array_join(audits, "").alias("audit"),
    )


def _extract_edits(segments_df: DataFrame) -> DataFrame:
    """Return each repaired turn's ``position``, ``edit``, role ``initial`` and source row ``number``."""
    n_output = F.length(F.translate("audit", DELETE, ""))
    offsets_df = segments_df.select(
        "*", (F.sum(n_output).over(_segment_window()) - n_output).alias("offset")
    )
    steps = F.arrays_zip(
        F.split("audit", "").alias("edit"), F.split("roles", "").alias("initial")
    )
    edits_df = (
        offsets_df.repartition("number")
        .select("conv_id", "number", "offset", F.posexplode(steps))
        .select("*", "col.*")
    )

    def count_preceding(condition: Column) -> Column:
        window = (
            Window.partitionBy("number")
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.count_if(condition).over(window)

    edit = F.col("edit")
    source_number = F.col("number") + count_preceding(edit != INSERT)
    # Inserted turns get a negative join key: it matches no source turn and avoids the skew that null keys would cause.
    return edits_df.select(
        "conv_id",
        (F.col("offset") + count_preceding(edit != DELETE)).alias("position"),
        F.when(edit == INSERT, -1 - source_number)
        .otherwise(source_number)
        .alias("number"),
        "edit",
        "initial",
    ).where(edit != DELETE)


def _apply_edits(
    edits_df: DataFrame, ordered_df: DataFrame, normalized_df: DataFrame
) -> DataFrame:
    """Join edits to their text, deduplicated before the shuffle. Inserted turns use their number as a dummy digest."""
    sources_df = edits_df.hint("shuffle_hash").join(
        ordered_df.select("number", "turn", "content"), "number", "left"
    )
    keyed_df = sources_df.withColumn(
        "content", F.coalesce("content", F.col("number").cast("string").cast("binary"))
    )
    texts_df = normalized_df.select("content", "role", "text").dropDuplicates(
        ["content"]
    )
    new_role = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(new_role)
    return keyed_df.join(texts_df.hint("merge"), "content", "left").select(
        "conv_id",
        "position",
        role.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
        "turn",
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy("number")
