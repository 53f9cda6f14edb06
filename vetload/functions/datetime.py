"""Date and time column builders.

All timestamps are zone-free wall-clock values (``timestamp_ntz``). Formatting and
rounding are built from calendar fields so that no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

# Text accepted as a wall-clock timestamp: yyyy-MM-dd, a space or T, HH:mm:ss and an
# optional fraction of a second. Anything else, zone suffixes included, is rejected.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# An integer with optional sign and surrounding spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# A number with an optional decimal point and surrounding spaces.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"

DEFAULT_YEAR = 2023
DEFAULT_MONTH = 1

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_date(c: Column | str) -> Column:
    """A date or timestamp as ``dd-MM-yyyy``; the time of day is ignored. NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%02d-%02d-%04d", F.dayofmonth(c), F.month(c), F.year(c)))


def format_timestamp(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock, fraction dropped."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c)))


def round_to_minute(c: Column | str) -> Column:
    """Round to the nearest minute: down below 29.999 seconds, up from there.

    Rounding up can move the value into the next hour, day, month or year.
    """
    shifted = _col(c) + F.expr("INTERVAL '30.001' SECOND")
    return F.make_timestamp_ntz(F.year(shifted), F.month(shifted), F.dayofmonth(shifted),
                                F.hour(shifted), F.minute(shifted), F.lit(0))


def parse_timestamp_text(c: Column | str, fmt: str | None = None) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fff]`` text (space or ``T``) as local wall time.

    Text in any other shape (a zone suffix, a bare date, padding, ``"n/d"``, ``""``) and
    impossible dates give NULL. With ``fmt`` (a Spark datetime pattern such as
    ``"dd/MM/yyyy HH:mm"``) the text must match that pattern instead; the value is read
    in the session zone and returned as its wall-clock time, so use a UTC session (as
    ``build_session`` does) to keep times that a daylight-saving change skips.
    """
    text = _col(c)
    if fmt is not None:
        return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def zoned_to_wall_clock(c: Column | str, zone: str | None = None) -> Column:
    """Turn a zone-aware timestamp into the wall-clock time it shows in ``zone``.

    Without a zone the session zone is used, which is how Spark displays the value.
    """
    c = _col(c)
    if zone is None:
        return c.cast("timestamp_ntz")
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def as_wall_clock(df: DataFrame, name: str, zone: str | None = None, fmt: str | None = None) -> Column:
    """Column ``name`` of ``df`` as ``timestamp_ntz``, whatever its stored type.

    Text is parsed per :func:`parse_timestamp_text` (with ``fmt`` when given), a
    zone-aware timestamp becomes its wall-clock time and a zone-free timestamp is kept.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, TimestampType):
        return zoned_to_wall_clock(c, zone)
    if isinstance(dtype, StringType):
        return parse_timestamp_text(c, fmt)
    return parse_timestamp_text(c.cast("string"), fmt)


def nanos_to_wall_clock(c: Column | str) -> Column:
    """Nanoseconds since 1970-01-01 (wall clock) as a microsecond ``timestamp_ntz``."""
    nanos = _col(c)
    micros = F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def year_of(c: Column | str) -> Column:
    """Calendar year of a timestamp; NULL when NULL."""
    return F.year(_col(c))


def month_of(c: Column | str) -> Column:
    """Calendar month of a timestamp; NULL when NULL."""
    return F.month(_col(c))


def year_from_text(c: Column | str, default: int = DEFAULT_YEAR) -> Column:
    """Year read from characters 1-4 of the text, when at least four characters form an integer."""
    text = _col(c)
    head = F.substring(text, 1, 4)
    value = F.when((F.length(text) >= 4) & head.rlike(INTEGER_TEXT), F.trim(head).try_cast("int"))
    return F.coalesce(value, F.lit(default))


def month_from_text(c: Column | str, default: int = DEFAULT_MONTH) -> Column:
    """Month read from characters 6-7 when the text has seven characters and a ``-`` fifth.

    There is no range check: ``"2024-13"`` gives 13.
    """
    text = _col(c)
    part = F.substring(text, 6, 2)
    ok = (F.length(text) >= 7) & (F.substring(text, 5, 1) == "-") & part.rlike(INTEGER_TEXT)
    return F.coalesce(F.when(ok, F.trim(part).try_cast("int")), F.lit(default))


def coerce_int(c: Column | str, default: int) -> Column:
    """Read text as a number (a decimal point is allowed) and truncate it toward zero.

    Unreadable text, NULL and values outside the integer range give ``default``.
    """
    text = _col(c).cast("string")
    number = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("decimal(38,6)"))
    truncated = number.try_cast("int")
    return F.coalesce(truncated, F.lit(default))


def year_text_to_int(c: Column | str, default: int = DEFAULT_YEAR) -> Column:
    """Year from characters 1-4 of creation-time text, truncated, default 2023."""
    return coerce_int(F.substring(_col(c), 1, 4), default)


def month_text_to_int(c: Column | str, default: int = DEFAULT_MONTH) -> Column:
    """Month from characters 6-7 of creation-time text, truncated, default 1."""
    return coerce_int(F.substring(_col(c), 6, 2), default)


def drop_timezone(df: DataFrame, zone: str | None = None) -> DataFrame:
    """Turn every zone-aware timestamp column into zone-free wall-clock time.

    ``zone`` names the clinic's local zone; without it the session zone is used.
    Other columns pass unchanged and keep their position.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampType):
            cols.append(zoned_to_wall_clock(F.col(field.name), zone).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
