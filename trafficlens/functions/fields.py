"""Parsing of the space-separated text formats: packet lines, file names, rate lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal number, with an optional sign.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# File names written by a traffic source: Packets<epoch second opened>.
FILE_OPENED_PATTERN = r"Packets([0-9]+)$"
MAX_EPOCH_SECOND = (2**63 - 1) // 10**6


def split_fields(value: Column | str) -> Column:
    """Split at every single space, keeping empty pieces (doubled, leading and
    trailing spaces give empty fields, as the format's readers see them)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, " ", -1)


def strip_space(value: Column) -> Column:
    """Remove outer white space (spaces, tabs, carriage returns, line feeds)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def parse_size(text: Column) -> Column:
    """A size field as DECIMAL(18,6), rounded half away from zero; null when it
    is not a plain or exponent decimal of absolute value below 10^12."""
    t = strip_space(text)
    # a DECIMAL(18,6) has room for twelve digits before the point
    return F.when(t.rlike("^" + DECIMAL_PATTERN + "$"), t.try_cast("decimal(38,6)").try_cast("decimal(18,6)"))


def parse_long(text: Column) -> Column:
    """A field as a 64-bit integer, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def file_opened_at(path: Column) -> Column:
    """The epoch second after ``Packets`` at the end of a landing path, as a timestamp."""
    digits = F.regexp_extract(path, FILE_OPENED_PATTERN, 1)
    seconds = digits.try_cast("bigint")
    # later seconds don't fit a timestamp of microseconds
    return F.when(seconds <= F.lit(MAX_EPOCH_SECOND), F.timestamp_seconds(seconds))


def format_size(size: Column) -> Column:
    """A size in plain notation with exactly six decimals (DECIMAL(18,6) prints
    its full scale and never switches to exponent notation)."""
    return size.cast("decimal(18,6)").cast("string")
