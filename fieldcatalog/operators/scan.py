"""Exclusive running aggregates (prefix sums and maxima) that stay bounded.

A running total per key is usually written as a window partitioned by the
key. That puts every row of a key in one task, and one key (one export file,
one hot field) may hold a large share of all rows. Here the ordering column,
a bigint, is cut into blocks of ``2**bits`` consecutive values:

1. inside each block a window computes the running value (a window
   partition never holds more than ``2**bits`` rows);
2. block totals form a much smaller table keyed by ``order >> bits``, whose
   own running values come from the same procedure one level up;
3. each row combines the running value of the blocks before its block with
   its running value inside the block.

After ``ceil(64 / bits)`` levels the remaining keys span at most ``2**bits``
values per partition key, so no level ever has an unbounded window, however
the order values are spread. Levels whose tables are small are broadcast by
Spark's own size check (autoBroadcastJoinThreshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def exclusive_scan(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    aggs: dict[str, tuple[str, str]],
    bits: int = 16,
    level: int = 0,
) -> DataFrame:
    """Add, for every row, the aggregate of the rows *before* it.

    ``aggs`` maps an output column to ``(value column, 'sum'|'max'|'min')``.
    Rows must be unique in ``(part_cols, order_col)``; ``order_col`` is a
    bigint. Sums of no rows are 0; maxima and minima of no rows are null.
    """
    part_cols = list(part_cols)
    top = bits * (level + 1) >= 64
    if top:
        w = Window.partitionBy(*part_cols).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        out = df
        for name, (value, kind) in aggs.items():
            running = _AGGS[kind](value).over(w)
            out = out.withColumn(name, F.coalesce(running, F.lit(0)) if kind == "sum" else running)
        return out

    block = f"_blk{level}"
    with_block = df.withColumn(block, F.shiftright(F.col(order_col), bits))
    w = Window.partitionBy(*part_cols, block).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inside = with_block
    for name, (value, kind) in aggs.items():
        inside = inside.withColumn(f"_in_{name}", _AGGS[kind](value).over(w))

    totals = with_block.groupBy(*part_cols, block).agg(
        *[_AGGS[kind](value).alias(f"_tot_{name}") for name, (value, kind) in aggs.items()]
    )
    before_blocks = exclusive_scan(
        totals,
        part_cols,
        block,
        {f"_pre_{name}": (f"_tot_{name}", kind) for name, (value, kind) in aggs.items()},
        bits,
        level + 1,
    ).select(*part_cols, block, *[f"_pre_{name}" for name in aggs])

    joined = inside.join(before_blocks, [*part_cols, block], "left")
    for name, (value, kind) in aggs.items():
        joined = joined.withColumn(
            name, _combine(kind, F.col(f"_pre_{name}"), F.col(f"_in_{name}"))
        )
    drop = [block] + [f"_in_{n}" for n in aggs] + [f"_pre_{n}" for n in aggs]
    return joined.drop(*drop)
