"""Parsing of order-line text fields: times, quantities and amounts.

Each parser is a native expression: a pattern guard decides what is
accepted, and a ``try_`` conversion turns impossible values (30 February,
an int overflow) into NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordwise.functions.text import let, trim_ws

# ISO 8601 date, optionally with a time of HH:MM, HH:MM:SS or HH:MM:SS and a
# 1-6 digit fraction, optionally with Z or a +HH:MM / -HH:MM offset.
ISO_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:T([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)
# Compact basic form YYYYMMDDTHHMMSS, no offset.
COMPACT_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])$"

# The usual shape, without white space, fraction or offset. Needs one match and a cast.
PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?\z"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _int(c: Column, default: str = "0") -> Column:
    return F.when(c == "", F.lit(default)).otherwise(c).cast("int")


def _time_parts(c: Column) -> Column:
    """Trimmed time text as an array of 8 parts, NULL when unreadable.

    Parts: year, month, day, hour, minute, second, fraction, zone; absent
    optional parts are empty strings. The text is trimmed once and each
    accepted shape is matched once, so every row runs a fixed, small number
    of regular expressions.
    """

    def parts(s: Column) -> Column:
        return (
            F.when(s.rlike(ISO_TIME),
                   F.split(F.regexp_replace(s, ISO_TIME, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|", -1))
            .when(s.rlike(COMPACT_TIME),
                  F.split(F.regexp_replace(s, COMPACT_TIME, "$1|$2|$3|$4|$5|$6||"), r"\|", -1))
        )

    return let(trim_ws(c), parts)


def _utc_from_parts(p: Column, keep_fraction: bool) -> Column:
    def part(i: int) -> Column:
        return F.element_at(p, i)

    seconds = _int(part(6))
    if keep_fraction:
        sec = F.concat(
            F.lpad(seconds.cast("string"), 2, "0"), F.lit("."), F.rpad(part(7), 6, "0")
        ).cast("decimal(8,6)")
    else:
        sec = seconds.cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(
        _int(part(1)), _int(part(2)), _int(part(3)), _int(part(4)), _int(part(5)), sec)
    zone = part(8)
    offset_minutes = F.when(
        zone.rlike(r"^[+-]"),
        F.when(zone.startswith("-"), -1).otherwise(1)
        * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(0)
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(p.isNotNull(), utc)


def parse_timestamp_utc(c: Column, keep_fraction: bool = True) -> Column:
    """ISO text to a UTC ``timestamp_ntz``; unreadable text gives NULL.

    Without an offset the text is already UTC; with one it is shifted to
    UTC. A date alone is midnight. With ``keep_fraction=False`` the fraction
    of a second is dropped (toward the earlier second), as stored times are.
    """
    return F.when(c.rlike(PLAIN_TIME), F.substring(c, 1, 19).try_cast("timestamp_ntz")).otherwise(
        let(_time_parts(c), lambda p: _utc_from_parts(p, keep_fraction)))


def parse_quantity(c: Column) -> tuple[Column, Column]:
    """Quantity text to (int value, ok). Missing is 0; signs allowed."""
    s = trim_ws(c)
    missing = c.isNull() | (s == "")
    value = F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))
    return (
        F.when(missing, F.lit(0)).otherwise(value),
        missing | value.isNotNull(),
    )


def parse_amount(c: Column) -> tuple[Column, Column]:
    """Amount text to (decimal(12,2) value, ok). Missing is 0.00.

    Plain or exponent notation; rounded half away from zero to two places;
    absolute values of 10^10 or more after rounding are rejected.
    """
    s = trim_ws(c)
    missing = c.isNull() | (s == "")
    # the second cast rejects what is too large after rounding
    value = F.when(s.rlike(DECIMAL_TEXT), s.try_cast("decimal(38,2)").try_cast("decimal(12,2)"))
    return (
        F.when(missing, F.lit(Decimal("0.00")).cast("decimal(12,2)")).otherwise(value),
        missing | value.isNotNull(),
    )


def month_label(ts: Column) -> Column:
    """Calendar month of a ``timestamp_ntz`` as ``YYYY-MM``; NULL stays NULL."""
    return F.when(
        ts.isNotNull(),
        F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"),
                 F.lpad(F.month(ts).cast("string"), 2, "0")),
    )


def month_start(ts: Column) -> Column:
    """First instant of the month of a ``timestamp_ntz``."""
    return F.trunc(ts.cast("date"), "MM").cast("timestamp_ntz")
