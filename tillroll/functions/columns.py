"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receipt statuses the business questions compare; FINISHED is reported as ACCEPTED.
ACCEPTED_STATUS = "FINISHED"
REJECTED_STATUS = "REJECTED"
STATUS_LABELS = {"FINISHED": "ACCEPTED"}

# Brand words that name no brand, and the short words that stand for a longer brand name.
ITEM_NOT_FOUND = "ITEM NOT FOUND"
UNINFORMATIVE_BRANDS = ("deleted",)
BRAND_ALIASES = {"ben": "ben & jerrys", "capri": "capri sun"}

# Every catalogue barcode starts with this prefix; item barcodes often do not.
CATALOGUE_PREFIX = "51111"

SECONDS_PER_DAY = 86_400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp in whole seconds, rounding down.

    Pure integer arithmetic, so negative epochs round down too. NULL stays NULL.
    """
    ms = col(ms).cast("long")
    return F.timestamp_seconds((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast(
        "timestamp"
    )


def epoch_ms_to_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounding down."""
    ms = col(ms).cast("long")
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("long")


def date_field(struct_col: str) -> Column:
    """A ``{"$date": ms}`` field as a whole-second timestamp."""
    return epoch_ms_to_ts(F.col(struct_col).getField("$date"))


def oid(struct_col: str) -> Column:
    """The ``$oid`` text of an object id struct."""
    return F.col(struct_col).getField("$oid")


def decimal_text(c: Column | str, default: float | None = None) -> Column:
    """Decimal text such as ``"2.50"`` as a double; text that is no number gives NULL."""
    value = col(c).try_cast("double")
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def first_word(c: Column | str) -> Column:
    """Text before the first space; the whole text without one; '' if it starts with one."""
    return F.substring_index(col(c), " ", 1)


def brand_name(catalogue_name: Column | str, description: Column | str) -> Column:
    """Catalogue name, else the description's first word, lower-cased."""
    return F.lower(F.coalesce(col(catalogue_name), first_word(description)))


def recode_brand(c: Column | str) -> Column:
    """Replace brand words that stand for a longer name; others pass through."""
    c = col(c)
    out = c
    for short, full in reversed(list(BRAND_ALIASES.items())):
        out = F.when(c == F.lit(short), F.lit(full)).otherwise(out)
    return out


def informative_brand(c: Column | str) -> Column:
    """True for a brand name worth ranking: not NULL and not a deletion marker."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*UNINFORMATIVE_BRANDS)


def status_label(c: Column | str) -> Column:
    """Report FINISHED as ACCEPTED; other statuses pass through."""
    c = col(c)
    out = c
    for raw, label in STATUS_LABELS.items():
        out = F.when(c == F.lit(raw), F.lit(label)).otherwise(out)
    return out


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month (session time zone, UTC in every job)."""
    return F.date_trunc("month", col(ts))


def minus_months(ts: Column | str, months: int) -> Column:
    """Calendar months back, keeping the time of day and clamping to the month's end."""
    return col(ts) - F.make_ym_interval(F.lit(0), F.lit(months))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both any instant in a month)."""
    later, earlier = col(later), col(earlier)
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


# ---------------------------------------------------------------- calendar anchors
# Anchors such as "the month of the latest scan" are single values. They are fetched once
# as literals so scan filters on them reach the Parquet reader (row groups outside the
# range are skipped) and identical plan fragments stay identical, letting Spark reuse them.


def utc_from_ms(ms: int):
    import datetime as dt

    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)


def month_floor(t):
    return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def shift_months(t, months: int):
    """Calendar months forward (negative: back), keeping the time, clamping the day."""
    import calendar

    index = t.year * 12 + (t.month - 1) + months
    year, month = divmod(index, 12)
    day = min(t.day, calendar.monthrange(year, month + 1)[1])
    return t.replace(year=year, month=month + 1, day=day)


def epoch_seconds(t) -> int:
    import datetime as dt

    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


def ts_literal(t) -> Column:
    """A naive UTC datetime as a timestamp literal independent of the session zone."""
    return F.timestamp_seconds(F.lit(epoch_seconds(t)))
