"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Touch kinds and their order: at equal times a click sorts before an impression.
CLICK = "click"
IMPRESSION = "impression"
OTHER = "Other"
# Feature suffixes of the two kinds: "<sub_channel>_1" clicks, "<sub_channel>_2" impressions.
CLICK_SUFFIX = "_1"
IMPRESSION_SUFFIX = "_2"
# Model feature names of the two pools of rare features.
POOL_PREFIX = "subChAggr"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: str | Column) -> Column:
    """Hierarchy label cleaning: drop ``'`` and ``+``, turn space and ``-`` into ``_``.

    Case is kept, so ``Brand Search`` and ``brand_search`` stay different.
    """
    return F.translate(F.translate(col(c), "'+", ""), " -", "__")


def kind_rank(kind: str | Column) -> Column:
    """0 for a click, 1 for an impression: the tie order of touches at one time."""
    return F.when(col(kind) == F.lit(CLICK), F.lit(0)).otherwise(F.lit(1))


def weekday(ts: str | Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return (F.dayofweek(col(ts)) - 1).cast("int")


def iso_week_key(ts: str | Column) -> Column:
    """ISO week-year and two-digit ISO week, e.g. 2016-01-03 -> '201553'."""
    c = col(ts)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), c).cast("string"),
        F.lpad(F.weekofyear(c).cast("string"), 2, "0"),
    )


def month_key(ts: str | Column) -> Column:
    """Calendar year and month, 'YYYYMM'."""
    return F.date_format(col(ts), "yyyyMM")


def is_search_keyword(keyword: str | Column) -> Column:
    """A paid-search click: a keyword that is not null, not '' and not '0'.

    The result is never null, so a null keyword counts as not search.
    """
    k = col(keyword)
    return F.coalesce(k.isNotNull() & (k != F.lit("")) & (k != F.lit("0")), F.lit(False))


def user_draw(user: str | Column, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) per user.

    The first 8 hex digits of md5(seed || ':' || user_id), as an unsigned
    integer, divided by 2^32.  The same user always gets the same draw for one
    seed, so samples keep or drop whole users on every table.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(user)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def identified_user(user: str | Column) -> Column:
    """User id present and not the unidentified sentinel '0'."""
    u = col(user)
    return u.isNotNull() & (u != F.lit("0"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact elapsed seconds between two timestamps, as a double."""
    micros = F.timestamp_diff("MICROSECOND", col(earlier), col(later))
    return micros.cast("double") / F.lit(1e6)


def feature_name(sub_channel: str | Column, kind: str | Column) -> Column:
    """Model feature of a touch: its sub-channel with '_1' (click) or '_2' (impression)."""
    suffix = F.when(col(kind) == F.lit(CLICK), F.lit(CLICK_SUFFIX)).otherwise(F.lit(IMPRESSION_SUFFIX))
    return F.concat(col(sub_channel), suffix)


def daypart(hour: str | Column) -> Column:
    """Start hour of the daypart holding ``hour``: the largest of 0, 6, 10, 12, 16, 18, 20, 23 not above it."""
    h = col(hour)
    starts = [23, 20, 18, 16, 12, 10, 6]
    expr = F.lit(0)
    for s in reversed(starts):
        expr = F.when(h >= F.lit(s), F.lit(s)).otherwise(expr)
    return expr.cast("int")
