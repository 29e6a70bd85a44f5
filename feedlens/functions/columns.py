"""Action tests, date bounds, safe ratios and labels as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"


def is_view(action: str = "action") -> Column:
    """A view is a row whose action is exactly ``view``; case and white space matter."""
    return F.col(action) == F.lit(VIEW)


def is_like(action: str = "action") -> Column:
    """A like is a row whose action is exactly ``like``."""
    return F.col(action) == F.lit(LIKE)


def views(action: str = "action") -> Column:
    return F.count_if(is_view(action)).alias("views")


def likes(action: str = "action") -> Column:
    return F.count_if(is_like(action)).alias("likes")


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("Z", "")).replace(tzinfo=None)


def ts_lit(value) -> Column:
    """A timestamp literal read in the session time zone (UTC); folds into scan filters."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def in_days(start, end, time: str = "time") -> Column:
    """Rows whose UTC date lies in ``[start, end]``, written as a timestamp range so that
    the predicate reaches the Parquet scan."""
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    return (F.col(time) >= ts_lit(lo)) & (F.col(time) < ts_lit(hi))


def in_range(lo, hi, time: str = "time") -> Column:
    """Half-open timestamp range ``lo <= time < hi``."""
    return (F.col(time) >= ts_lit(lo)) & (F.col(time) < ts_lit(hi))


def utc_date(time: str = "time") -> Column:
    return F.to_date(F.col(time))


def label(col: str) -> Column:
    """A dimension value as text: integers as plain decimal strings, NULL as ``unknown``."""
    return F.coalesce(F.col(col).cast("string"), F.lit("unknown"))
