"""Keeping the rows that belong to wanted groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matching(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose keys occur in ``groups``; null keys equal each other."""
    wanted = groups.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return df.join(wanted, same, "left_semi")
