"""Conversation repair: detect defective turns and find the minimum-cost edits that restore a valid role order.

Spark detects the defects and sorts the turns, passing only a two-character code per turn to `role_order`. A
conversation too large for one task is split into segments. Each segment is composed into a single step, a search over
those steps finds the boundary states, and all segments are then repaired in parallel. Splitting does not affect the edits.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortspark.functions.codes import first_match
from cohortspark.llm import role_order
from cohortspark.llm.frames import NULL_ID_SENTINEL, broadcast_if_small, non_null_id
from cohortspark.llm.role_order import EditCosts, Transition, Step
from cohortspark.operators.ordering import with_running_totals
from cohortspark.operators.staging import materialise

# Target segment size; a segment exceeds it by less than its last turn. No task searches more than `MAX_STEPS` segments.
SEGMENT_BYTES = 1024**2
MAX_STEPS = 1024
_TURN_BYTES = 256

DEFECT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: bigint, label: int>>"
)
_EDIT_SCRIPT_SCHEMA = (
    "struct<cost: bigint, edits: array<struct<edit: string, row: int, role: string>>>"
)


def _apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*(value.as_py() for value in row))
                for row in zip(*arrays, strict=True)
            ],
            arrow_type,
        )

    return arrow_udf(apply_to_batch, data_type)(*columns)


def _classify_turn(is_duplicate: Column) -> Column:
    """Build a turn struct that sorts in conversation order, with its first matching `fault` and its `kind` code."""
    last_char = right(rtrim(coalesce("text", lit("")), lit(WHITE_SPACE)), lit(1))
    is_blank = last_char == ""
    is_truncated = ~last_char.isin(*SENTENCE_TERMINATORS)
    role_initial = left("role", lit(1))
    defect = first_match(
        dict(zip(DEFECT_TYPES, (is_blank, is_duplicate, is_truncated), strict=True))
    )
    quality_code = first_match(
        {
            role_order.WORTHLESS: is_blank | is_duplicate,
            role_order.CUT_SHORT: is_truncated,
        }
    )
    kind = concat(
        when(role_initial.isin(*role_order.INITIALS), role_initial).otherwise(
            role_order.OTHER_ROLE
        ),
        quality_code.otherwise(role_order.SOUND),
    )
    return struct(
        "turn",
        "role",
        "text",
        is_duplicate.alias("is_repeat"),
        defect.alias("fault"),
        kind.alias("kind"),
    )


def _turn_kinds(is_last: Column) -> Column:
    return (
        when(is_last, array_append("turns.kind", role_order.END))
        .otherwise(col("turns.kind"))
        .alias("kinds")
    )


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    flagged = turns.repartition("conv_id").withColumn("is_repeat", is_duplicate)
    grouped = flagged.groupBy("conv_id").agg(
        sort_array(collect_list(_classify_turn(col("is_repeat")))).alias("turns")
    )
    search_cols = {
        "first": lit(role_order.OPENING),
        "last": lit(role_order.OPENING),
        "kinds": _turn_kinds(lit(True)),
    }
    segment_cols = {
        "place": lit(0).cast("long"),
        "before": lit(None).cast("struct<turn: bigint, kind: string>"),
    }
    return grouped.withColumns({**search_cols, **segment_cols, "is_whole": lit(True)})


def _with_boundary_states(steps: DataFrame, n_positions: int) -> DataFrame:
    """Return the `first` and `last` state of each step on the minimum-cost path.

    `steps` has the columns `conv_id`, `place` (less than `n_positions`) and `moves`.
    """

    def parse_steps(run: list[list[dict]]) -> list[Step]:
        return [[Transition(**transition) for transition in step] for step in run]

    sorted_steps = sort_array(collect_list(struct("place", "moves"))).alias("steps")
    runs = materialise(
        steps.groupBy("conv_id", expr(f"place DIV {MAX_STEPS} AS run")).agg(
            sorted_steps
        )
    )
    if n_positions <= MAX_STEPS:
        runs = runs.withColumns(
            {"first": lit(role_order.OPENING), "last": lit(role_order.OPENING)}
        )
    else:
        transitions = _apply_row_udf(
            lambda run: role_order.compose_steps(parse_steps(run)),
            _TRANSITIONS_SCHEMA,
            "steps.moves",
        )
        composed_steps = runs.select(
            "conv_id", col("run").alias("place"), transitions.alias("moves")
        )
        boundary_states = _with_boundary_states(
            composed_steps, math.ceil(n_positions / MAX_STEPS)
        )
        runs = runs.join(
            boundary_states.withColumnRenamed("place", "run"), ["conv_id", "run"]
        )
    states = _apply_row_udf(
        lambda run, *endpoints: role_order.find_best_state_path(
            parse_steps(run), *endpoints
        ),
        "array<int>",
        "steps.moves",
        "first",
        "last",
    )
    exploded = runs.select("conv_id", "steps", states.alias("states")).select(
        "*", posexplode("steps.place")
    )
    return exploded.selectExpr(
        "conv_id", "col AS place", "states[pos] AS first", "states[pos + 1] AS last"
    )


def _split_large_conversations(turns: DataFrame, steps: dict[str, Step]) -> DataFrame:
    """Split large conversations into segments. A turn's end byte offset, `stop`, identifies its sort position."""
    with_row_ids = materialise(turns.withColumn("row", monotonically_increasing_id()))
    with_offsets = with_running_totals(
        with_row_ids, ["size"], ["conv_id", "turn", "role", "text", "row"]
    )
    with_offsets = materialise(
        with_offsets.selectExpr(
            *turns.columns, "running_size - size AS start", "running_size AS stop"
        )
    )
    first_occurrences = with_offsets.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("stop").alias("stop")
    )
    segments = materialise(
        with_offsets.join(
            first_occurrences.select("stop", lit(True).alias("is_first")),
            "stop",
            "left",
        )
        .groupBy("conv_id", expr(f"start DIV {SEGMENT_BYTES} AS place"))
        .agg(
            sort_array(collect_list(_classify_turn(col("is_first").isNull()))).alias(
                "turns"
            ),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
    )
    last_turn = struct(
        *[element_at(f"turns.{name}", -1).alias(name) for name in ("turn", "kind")]
    )
    prev_segments = segments.select(
        "conv_id", col("stop").alias("start"), last_turn.alias("before")
    )
    next_segments = segments.select(
        "conv_id", col("start").alias("stop"), lit(True).alias("goes_on")
    )
    metadata = segments.join(prev_segments, ["conv_id", "start"], "left").join(
        next_segments, ["conv_id", "stop"], "left"
    )
    metadata = materialise(
        metadata.select(
            "conv_id", "place", "before", _turn_kinds(col("goes_on").isNull())
        )
    )

    transitions = _apply_row_udf(
        lambda kinds: role_order.compose_steps([steps[kind] for kind in kinds]),
        _TRANSITIONS_SCHEMA,
        "kinds",
    )
    n_positions = metadata.agg(F.max("place")).first()[0] + 1
    boundary_states = _with_boundary_states(
        metadata.select("conv_id", "place", transitions.alias("moves")), n_positions
    )
    join_keys = ["conv_id", "place"]
    return (
        segments.drop("start", "stop")
        .join(metadata.join(boundary_states, join_keys), join_keys)
        .withColumn("is_whole", lit(False))
    )


def _repair_segments(segments: DataFrame, steps: dict[str, Step]) -> DataFrame:
    def compute_script(kinds: list[str], first_state: int, last_state: int) -> tuple:
        return role_order.compute_edit_script(
            [steps[kind] for kind in kinds], first_state, last_state
        )

    def apply_edit(edit: Column) -> Column:
        source_turn = get("turns", edit["row"])
        fields = {
            "edit": edit["edit"],
            "fault": source_turn["fault"],
            "turn": source_turn["turn"],
            "role": coalesce(edit["role"], source_turn["role"]),
            "text": when(edit["row"].isNull(), "").otherwise(source_turn["text"]),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def sum_over_adjacent_turns(
        field: str, metric_fn: Callable[[Column, Column], Column]
    ) -> Column:
        values = col(f"turns.{field}")
        pair_metrics = zip_with(
            array_prepend(values, col(f"before.{field}")), values, metric_fn
        )
        return aggregate(
            pair_metrics, lit(0).cast("long"), lambda acc, x: acc + greatest(x, lit(0))
        )

    def is_invalid_transition(*kinds: Column) -> Column:
        return (
            ~concat(*[left(kind, lit(1)) for kind in kinds]).isin(
                *VALID_ROLE_TRANSITIONS
            )
        ).cast("int")

    def count_defects(defect_type: str) -> Column:
        return (
            F.size(F.filter("turns.fault", lambda defect: defect == defect_type))
            .cast("long")
            .alias(defect_type)
        )

    return segments.withColumn(
        "script",
        _apply_row_udf(compute_script, _EDIT_SCRIPT_SCHEMA, "kinds", "first", "last"),
    ).select(
        nullif("conv_id", lit(NULL_ID_SENTINEL)).alias("conv_id"),
        col("place").alias("piece"),
        "is_whole",
        sum_over_adjacent_turns(
            "turn", lambda prev_turn, turn: turn - prev_turn - 1
        ).alias("gaps"),
        *map(count_defects, DEFECT_TYPES),
        sum_over_adjacent_turns(
            "kind", lambda prev_kind, kind: is_invalid_transition(prev_kind, kind)
        ).alias("illegal"),
        "script.cost",
        array_join("script.edits.edit", "").alias("audit"),
        transform("script.edits", apply_edit).alias("edits"),
    )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Compute the minimum-cost repair of each conversation in a DataFrame of `conv_id`, `turn`, `role` and `text`.

    Returns one row per conversation with `is_whole` set, or several rows ordered by `piece` for a large conversation.
    `edits` lists the turns, each with an `edit` code: K (keep), R (relabel with the expected role), D (delete) or
    I (insert an empty turn). After repair, the role initials match `(s?(ua)+)?`. Cost ties are broken by the
    lexicographically smallest `audit`, the concatenation of these codes.

    A turn's `fault` is the first defect that applies: blank, duplicate (same role and text as an earlier turn) or
    truncated (no sentence terminator at the end). Blank and duplicate turns are always deleted. `METRIC_COLUMNS` count
    these defects, skipped turn numbers and invalid transitions between adjacent roles. They are additive across segments.

    Turns are sorted by turn number (nulls first), then by role and text, so a repeated row is a duplicate. Null or
    empty text is blank, a null role is never valid, and all rows with a null ID form one conversation. Texts and
    conversations may have any length. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    size = octet_length(concat_ws("", "role", "text")).cast("long") + _TURN_BYTES
    sized_turns = turns.select(
        non_null_id("conv_id"),
        col("turn").cast("long"),
        "role",
        "text",
        size.alias("size"),
    )
    conv_sizes = sized_turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    steps = costs.steps()
    large_ids = materialise(
        conv_sizes.where(col("size") > SEGMENT_BYTES).select("conv_id")
    )
    if large_ids.isEmpty():
        return _repair_segments(_group_whole_conversations(sized_turns), steps)
    large_ids = broadcast_if_small(large_ids)
    unsplit = _group_whole_conversations(
        sized_turns.join(large_ids, "conv_id", "left_anti")
    )
    return _repair_segments(
        unsplit.unionByName(
            _split_large_conversations(
                sized_turns.join(large_ids, "conv_id", "left_semi"), steps
            )
        ),
        steps,
    )


def _retained_turns() -> Column:
    return F.filter("edits", lambda turn: turn["edit"] != role_order.DELETE)


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per turn of the repaired conversations. `piece` and `position` define the turn order."""
    turns = repairs.select(
        "conv_id", "piece", posexplode(_retained_turns()).alias("position", "kept")
    )
    return turns.select("conv_id", "piece", "position", "kept.*")


def _summarize_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        segment.as_py() for batch in batches for segment in batch.to_struct_array()
    )
    for conv_id, conv_segments in groupby(segments, lambda segment: segment["conv_id"]):
        metrics = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for segment in conv_segments:
            metrics.update({name: segment[name] for name in METRIC_COLUMNS})
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        summary = {
            **metrics,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary]).add_column(
            0, "conv_id", pa.array([conv_id], pa.int64())
        )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation with `METRIC_COLUMNS`, `audit` and the `repaired_sha256` of its `role:text` lines.

    Partial SHA-256 digests cannot be merged, so the segments of a large conversation are streamed through one task.
    """
    lines = transform(
        _retained_turns(), lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    transcripts = repairs.withColumn(
        "transcript", array_join(lines, "\n").cast("binary")
    ).drop("edits")
    digest = sha2("transcript", 256).alias("repaired_sha256")
    unsplit_summaries = transcripts.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", digest
    )
    sorted_segments = (
        transcripts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return unsplit_summaries.union(
        sorted_segments.mapInArrow(
            _summarize_segments, unsplit_summaries.schema.toNullable()
        )
    )
