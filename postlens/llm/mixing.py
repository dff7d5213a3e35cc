"""Interleave data sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block ``j`` of a source with weight ``w`` is released at
slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Every slot takes the released block
with the earliest deadline. As a result, after any number of slots, each source deviates from its target
share by less than one block.

With integer shares the schedule is periodic, so one cycle is computed from the weights alone and each
row's slot is derived from its block index.

The slots of an exhausted source stay empty and are skipped, which redistributes its weight
proportionally across the remaining sources. The one-block bound counts these empty slots too.
"""

import heapq
import math
import sys
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, greatest, lit, struct

from postlens.llm.batches import column, get_passthrough_columns
from postlens.llm.offsets import with_offsets

MAX_SOURCES = 10_000
MAX_CYCLE_SLOTS = 100_000

SCHEDULE_COLUMNS = [
    "weight",
    "block",
    "place",
    "release_slot",
    "deadline_slot",
    "slot",
    "in_mix",
]


class MixSettings(NamedTuple):
    """Settings for weighting sources and splitting them into blocks.

    ``weights`` maps each source to its target weight, which defaults to its size raised to ``exponent``.
    ``size`` is the size of a row, e.g. its token count, and defaults to 1. ``block_size`` and ``budget``
    use the same unit. A row belongs to the block in which it starts. The mix ends with the block that
    reaches ``budget``. Without a budget, it continues until every source is exhausted.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    size: Column | None = None
    block_size: int = 8
    budget: int | None = None
    seed: int = 0


def weights_to_slot_counts(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to slots per cycle: exact if ``MAX_CYCLE_SLOTS`` allows, else rounded to at least 1."""
    total = math.fsum(weights)
    ratios = [
        Fraction(weight / total).limit_denominator(MAX_CYCLE_SLOTS)
        for weight in weights
    ]
    cycle_length = (
        min(math.lcm(*(ratio.denominator for ratio in ratios)), MAX_CYCLE_SLOTS)
        if all(ratios)
        else MAX_CYCLE_SLOTS
    )
    return [max(round(ratio * cycle_length), 1) for ratio in ratios]


def build_pfair_cycle(slot_counts: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one cycle, assigned earliest deadline first. Ties go to the earlier source."""
    cycle_length = sum(slot_counts)
    slots: list[list[int]] = [[] for _ in slot_counts]
    unreleased = [(0, source) for source in range(len(slot_counts))]
    released = []
    for slot in range(cycle_length):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(
                -(len(slots[source]) + 1) * cycle_length // slot_counts[source]
            )
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased,
            (len(slots[source]) * cycle_length // slot_counts[source], source),
        )
    return slots


def schedule_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    keep: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Assign every row a position in the interleaved schedule of all ``source`` values.

    Adds the source's ``weight``, the row's ``block`` and ``place`` (its offset in the block), the block's
    ``release_slot``, ``deadline_slot`` and ``slot``, and ``in_mix``: whether that slot is before the cutoff.

    A null source is treated like any other. A source without a positive weight gets nulls and is excluded
    from the mix. Weights for sources with no rows are ignored. Duplicate rows are scheduled separately.
    A null size counts as 0.
    """
    passthrough_cols = get_passthrough_columns(keep, SCHEDULE_COLUMNS)
    return _build_schedule(docs, settings, passthrough_cols).select(
        "row.*", *SCHEDULE_COLUMNS
    )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return the rows included in the mix, with all their columns, ordered by slot."""
    return (
        _build_schedule(docs, settings, docs.columns)
        .filter("in_mix")
        .orderBy("slot", "place", "doc_id")
        .select("row.*")
    )


def _build_schedule(
    docs: DataFrame, settings: MixSettings, passthrough_cols: Sequence[str]
) -> DataFrame:
    row_size = lit(1) if settings.size is None else greatest(settings.size, lit(0))
    rows = docs.select(
        struct(*map(column, passthrough_cols)).alias("row"),
        "doc_id",
        col("source").cast("string"),
        row_size.cast("bigint").alias("size"),
    )
    source_sizes = _collect_source_sizes(rows)
    weights = _compute_target_weights(source_sizes, settings)
    slot_counts = weights_to_slot_counts(list(weights.values()))
    slots = build_pfair_cycle(slot_counts)
    cycle_length = sum(slot_counts)
    cutoff_slot = _find_cutoff_slot(
        slots, [source_sizes[name] for name in weights], settings
    )

    def broadcast_table(**columns: pa.Array) -> DataFrame:
        return broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))

    source_lookup = broadcast_table(
        name=pa.array(list(weights), pa.string()),
        number=_to_int64_array(range(len(slot_counts))),
        share=_to_int64_array(slot_counts),
    )
    slot_lookup = broadcast_table(
        number=_to_int64_array(
            [
                source_index
                for source_index, count in enumerate(slot_counts)
                for _ in range(count)
            ]
        ),
        turn=_to_int64_array([turn for count in slot_counts for turn in range(count)]),
        cycle_slot=_to_int64_array(
            [slot for source_slots in slots for slot in source_slots]
        ),
    )
    indexed = rows.join(source_lookup, expr("source <=> name"), "left").fillna(
        -1, ["number"]
    )
    blocks = with_offsets(indexed, ["number"], "doc_id", "size", settings.seed)
    blocks = blocks.withColumn(
        "block", expr(f"if(number < 0, NULL, offset div {settings.block_size})")
    )
    scheduled = blocks.withColumn("turn", expr("block % share")).join(
        slot_lookup, ["number", "turn"], "left"
    )
    return scheduled.selectExpr(
        "row",
        "doc_id",
        f"share / {max(cycle_length, 1)} AS weight",
        "block",
        f"offset - block * {settings.block_size} AS place",
        f"(block * {cycle_length}) div share AS release_slot",
        f"((block + 1) * {cycle_length} + share - 1) div share AS deadline_slot",
        f"(block div share) * {cycle_length} + cycle_slot AS slot",
    ).withColumn("in_mix", coalesce(col("slot") < cutoff_slot, lit(False)))


def _to_int64_array(values: Sequence[int]) -> pa.Array:
    return pa.array(values, pa.int64())


def _collect_source_sizes(df: DataFrame) -> dict[str | None, int]:
    sizes = (
        df.groupBy("source").agg(F.sum("size")).orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources: group them into fewer before mixing"
        )
    return dict(sizes)


def _compute_target_weights(
    sizes: Mapping[str | None, int], settings: MixSettings
) -> dict[str | None, float]:
    if settings.weights is None:
        return {name: size**settings.exponent for name, size in sizes.items() if size}
    return {
        name: settings.weights[name]
        for name, size in sizes.items()
        if size and settings.weights.get(name, 0) > 0
    }


def _find_cutoff_slot(
    slots: Sequence[Sequence[int]], sizes: Sequence[int], settings: MixSettings
) -> int:
    """Return the first slot before which the budget is reached, or ``sys.maxsize`` if the budget excludes nothing."""
    if settings.budget is None or settings.budget >= sum(sizes):
        return sys.maxsize
    cycle_length = sum(map(len, slots))

    def cumulative_size(end: int) -> int:
        block_counts = (
            end // cycle_length * len(source_slots)
            + bisect_left(source_slots, end % cycle_length)
            for source_slots in slots
        )
        return sum(
            min(n * settings.block_size, size) for n, size in zip(block_counts, sizes)
        )

    return bisect_left(range(sys.maxsize), settings.budget, key=cumulative_size)
