"""Window operators over per-entity time series.

Every window here is partitioned by an entity-season (a team or player in
one competition season) and ordered within it, so a window partition is
bounded by the number of rounds in a season. All expressions of one job
share a single ``WindowSpec``, which Spark evaluates after one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def spec(partition: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(*order)


def previous_filled(c: str, w: WindowSpec) -> Column:
    """The previous row's value, with null (including the first row) as 0."""
    return F.coalesce(F.lag(F.col(c), 1).over(w), F.lit(0))


def prior_sum(c: str, w: WindowSpec) -> Column:
    """Sum of the earlier rows' values, null counted as 0; 0 for the first row."""
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(frame), F.lit(0))


def form_columns(
    values: Sequence[str], w: WindowSpec, unbiased: bool = False,
    prev_prefix: str = "prev_", cum_prefix: str = "cum_",
) -> list[Column]:
    """Previous-row values and season-to-date means of those zero-filled values.

    For the k-th row with earlier values x1..x(k-1): prev = x(k-1) (0 if
    missing or k = 1) and cum = (0 + x1 + ... + x(k-1)) / k, counting the
    filled-in first zero. With ``unbiased`` the mean is over the k-1 earlier
    rows only, null for the first row.
    """
    k = F.row_number().over(w)
    cols = [previous_filled(v, w).alias(prev_prefix + v) for v in values]
    if unbiased:
        cols += [F.when(k > 1, prior_sum(v, w) / (k - 1)).alias(cum_prefix + v) for v in values]
    else:
        cols += [(prior_sum(v, w) / k).alias(cum_prefix + v) for v in values]
    return cols


def full_frame_mean(c: str | Column, w: WindowSpec, start: int, end: int) -> Column:
    """Mean over the frame ``[start, end]`` rows, null unless the frame is full and has no nulls."""
    c = F.col(c) if isinstance(c, str) else c
    frame = w.rowsBetween(start, end)
    width = end - start + 1
    return F.when(F.count(c).over(frame) == width, F.avg(c).over(frame))


def running_totals(values: Sequence[str], w: WindowSpec) -> list[Column]:
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    return [F.sum(v).over(frame).alias(v) for v in values]


def run_lengths(flag: str, w: WindowSpec, rank_col: str = "_k") -> Column:
    """Length of the run of true ``flag`` values ending at each row (0 where false).

    Needs ``rank_col`` holding ``row_number()`` over ``w``: the run length is
    the row number minus that of the last false row before it.
    """
    last_break = F.max(F.when(~F.col(flag), F.col(rank_col))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    return F.when(F.col(flag), F.col(rank_col) - F.coalesce(last_break, F.lit(0))).otherwise(0)
