"""Reusable column expressions.

Every function returns a native Spark ``Column``: they expand inside the optimizer's plan and
run in whole-stage code generation, so none of them costs a Python round trip per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer written in ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

NULL_SENTINEL = "<null>"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column) -> Column:
    """True when the text is an optionally signed run of digits that fits in 64 bits."""
    c = _col(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def safe_integer(c: str | Column) -> Column:
    """Text to bigint; anything that is not plain integer text becomes NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def strict_integer(c: str | Column, label: str) -> Column:
    """Text to bigint; a non-NULL text that is not an integer fails the job.

    Built on ``raise_error`` so the rule holds whatever the session's ANSI setting is.
    """
    c = _col(c)
    return F.coalesce(
        c.try_cast("bigint"),
        F.when(c.isNotNull(), F.raise_error(
            F.concat(F.lit(f"{label}: not an integer: '"), c, F.lit("'")))).cast("bigint"))


def whole_number(c: str | Column) -> Column:
    """A floating zone id such as 132.0 as a bigint; NULL stays NULL."""
    return _col(c).cast("bigint")


def timestamp_text(c: str | Column) -> Column:
    """Timestamp written as 'YYYY-MM-DD HH:MM:SS', independent of the session time zone."""
    return F.date_format(_col(c), TIMESTAMP_TEXT)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def concat_fields(columns: Iterable[str | Column], separator: str = "",
                  null_as: str = "") -> Column:
    """Joins values as text; a NULL is written as ``null_as`` (coalesced before joining,
    because ``concat_ws`` would silently skip it)."""
    parts = [F.coalesce(_as_text(_col(c)), F.lit(null_as)) for c in columns]
    return F.concat_ws(separator, *parts)


def row_hash(columns: Iterable[str | Column], separator: str = "") -> Column:
    """16-byte MD5 digest of the columns joined without separator, NULL as empty text.

    The default is never used.  It shows Spark that no digest is NULL; a join on one would
    otherwise compute every digest a second time to filter out NULLs.
    """
    return F.coalesce(F.unhex(F.md5(concat_fields(columns, separator, ""))), F.lit(b""))


def surrogate_key(columns: Iterable[str | Column]) -> Column:
    """Lower-case hex MD5 of the columns joined by '-', NULL written as '<null>'."""
    return F.md5(concat_fields(columns, "-", NULL_SENTINEL))


def map_codes(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """Maps codes to labels; a code outside the mapping gives NULL."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr


def minute_index(c: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock timestamp (no zone involved)."""
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(c).cast("bigint") * 60 + F.minute(c).cast("bigint")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed between two times: both are truncated to the minute first,
    so 10:00:59 to 10:01:01 is 1 and the reverse is -1; NULL when either is NULL."""
    return minute_index(end) - minute_index(start)


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def calendar_date(c: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(c))


def wall_clock(value: datetime | None) -> Column:
    """A wall-clock time as a literal.  It goes to Spark as text: a ``datetime`` would be shifted
    by the time zone of the machine that plans the query."""
    return F.lit(value.isoformat(sep=" ") if value else None).cast("timestamp_ntz")


def in_file_months(first: date, last: date, service: str) -> Column:
    """Rows delivered in a service's files of the months ``first`` to ``last``, as a plain range
    on ``source_file`` that the Parquet reader can use."""
    after = date(last.year + last.month // 12, last.month % 12 + 1, 1)
    return ((F.col("source_file") >= f"{service}_tripdata_{first:%Y-%m}")
            & (F.col("source_file") < f"{service}_tripdata_{after:%Y-%m}"))


def file_month(name: str | Column) -> Column:
    """First day of the YYYY-MM month named in a delivered file name."""
    ym = F.regexp_extract(_col(name), r"(\d{4}-\d{2})", 1)
    return F.to_date(F.concat(ym, F.lit("-01")))


def file_service(name: str | Column) -> Column:
    """Service prefix of a delivered file name: 'yellow', 'green' or 'fhv'."""
    return F.regexp_extract(_col(name), r"^(.*?)_tripdata", 1)


def base_file_name(c: str | Column) -> Column:
    """File name without directories and without a trailing '.gz'."""
    name = F.regexp_extract(_col(c), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.gz$", "")
