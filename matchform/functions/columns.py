"""Column expression builders.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation: no Python runs per row.
The rules for missing values follow the project's definitions, which differ
from Spark's defaults in a few places (strict sums, win flags).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that "missing" means one thing."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, floating: bool = True) -> Column:
    """True for null and, for floating columns, NaN."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def strict_sum(c: str | Column) -> Column:
    """Sum that is null when any input is null (inputs must have NaN as null)."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_mean(c: str | Column) -> Column:
    """Mean that is null when any input is null (inputs must have NaN as null)."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def win_flag(points_for: str | Column, points_against: str | Column) -> Column:
    """1 for a win, 0 for a draw or loss, null when either score is missing."""
    return (col(points_for) > col(points_against)).cast("int")


def match_date(localtime: str | Column) -> Column:
    """The first ten characters of the kick-off text as a date; null if not a valid date."""
    text = F.substring(col(localtime), 1, 10)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def valid_kickoff(localtime: str | Column) -> Column:
    """The kick-off as a wall-clock timestamp when it is a valid ``yyyy-MM-dd HH:mm:ss``."""
    c = col(localtime)
    return F.when(c.rlike(_DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def match_time(localtime: str | Column) -> Column:
    """``HH:mm:ss`` of a valid kick-off text, else null. No time-zone shift is applied."""
    c = col(localtime)
    return F.when(valid_kickoff(c).isNotNull(), F.substring(c, 12, 8))


def kickoff_hour(localtime: str | Column) -> Column:
    return F.hour(valid_kickoff(localtime))


def full_name(given: str | Column, surname: str | Column) -> Column:
    """Given name, a space, surname; a missing part is written ``NA``."""
    return F.concat_ws(" ", F.coalesce(col(given), F.lit("NA")), F.coalesce(col(surname), F.lit("NA")))


def is_in(c: str | Column, values: Iterable) -> Column:
    """List membership where a missing value gives false rather than null."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def to_map(values: Mapping[str, Column]) -> Column:
    """A ``map<string,double>`` column from named value columns, keys in the given order."""
    pairs = [x for k, v in values.items() for x in (F.lit(k), v.cast("double"))]
    return F.create_map(*pairs)


def map_or_null(present: Column, values: Mapping[str, Column]) -> Column:
    """``to_map`` when ``present`` holds, else a null map."""
    return F.when(present, to_map(values))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long."""
    return F.count(F.when(cond, F.lit(1)))
