"""Ordered carry-forward per key that stays balanced when one key is very hot.

"What was the last X before this row, for this key?" is the core of applying a
change log in order. A plain ``last(x, ignorenulls) OVER (PARTITION BY key ORDER BY
seq)`` puts every row of a key into one task, so a key holding a third of the log
would hold a third of the job. Here the scan runs in two levels instead:

1. rows are cut into (key, chunk) groups, where a chunk is a range of the order
   column, and each group is scanned on its own;
2. each group's last non-null value is summarised (an aggregate that combines
   map-side), the summaries of a key are scanned in chunk order (at most one row per
   chunk and key), and the carry-in is joined back to its group.

Chunks hold about equally many rows, however uneven the order column is, and a longer
log has more of them. A log of one chunk needs only the first level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 200_000
MOST_CHUNKS = 4096


def order_cuts(df: DataFrame, order: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> list[int]:
    """Ascending values of the order column that cut it into chunks of about equally many rows.

    One aggregate over the order column: its row count and its approximate quantiles.
    There are at most MOST_CHUNKS chunks; beyond that they grow with the table.
    """
    # As SQL text, since thousands of single literals take seconds to build.
    shares = ", ".join(f"{i / MOST_CHUNKS}D" for i in range(1, MOST_CHUNKS))
    rows, cuts = df.agg(F.count(order), F.expr(f"percentile_approx(`{order}`, array({shares}), {4 * MOST_CHUNKS})")).first()
    chunks = min(MOST_CHUNKS, math.ceil(rows / rows_per_chunk))
    return sorted({int(cuts[i * MOST_CHUNKS // chunks - 1]) for i in range(1, chunks)})


def chunk_of(order: str, cuts: list[int]) -> Column:
    """How many cuts are at or below a row's order value, found by halving the ascending cuts."""
    # One text literal, which Spark turns into the array once.
    values = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(values, n + step - 1) <= F.col(order), n + step).otherwise(n))


def carry_last(df: DataFrame, key: str, order: str, cuts: list[int], values: list[str], how: str = "last") -> DataFrame:
    """Add ``<v>_before`` for each column v: its last non-null value among earlier rows of the key.

    Earlier means a smaller ``order`` value; ``order`` must be unique within a key.
    ``cuts`` comes from ``order_cuts``. To carry a value that may legitimately be null,
    pass a struct wrapping it and leave the struct null on rows that do not set it. With
    how='max' or 'sum', the result is instead the largest value among the earlier rows, or
    their total (0 if there are none).
    """
    if how not in ("last", "max", "sum"):
        raise ValueError(f"unknown carry {how!r}")
    total = F.max if how == "max" else F.sum

    def scan(c: str) -> Column:
        return F.last(c, ignorenulls=True) if how == "last" else total(c)

    def summarise(v: str) -> Column:
        return F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))) if how == "last" else total(v)

    def combine(a: Column, b: Column) -> Column:
        if how == "sum":
            return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        return F.coalesce(a, b) if how == "last" else F.greatest(a, b)

    if not cuts:
        earlier = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        found = {v: scan(v).over(earlier) for v in values}
        return df.withColumns({f"{v}_before": F.coalesce(c, F.lit(0)) if how == "sum" else c for v, c in found.items()})

    df = df.withColumn("_chunk", chunk_of(order, cuts))
    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumns({f"_local_{v}": scan(v).over(within) for v in values})
    summary = df.groupBy(key, "_chunk").agg(*[summarise(v).alias(f"_last_{v}") for v in values])
    across = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(key, "_chunk", *[scan(f"_last_{v}").over(across).alias(f"_carry_{v}") for v in values])
    out = local.join(carry_in, [key, "_chunk"], "left")
    out = out.withColumns({f"{v}_before": combine(F.col(f"_local_{v}"), F.col(f"_carry_{v}")) for v in values})
    return out.drop("_chunk", *[f"_{p}_{v}" for v in values for p in ("local", "carry")])
