"""Typing of text fields: ids, scores and epoch times.

Every check is a built-in expression (regular expressions, ``try_cast``), so a
bad value becomes null instead of failing the task; callers decide whether a
null means "reject the line" or "fail the job".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around CSV fields: space and tab.
ASCII_BLANKS = " \t"

# Whole-text patterns for the accepted spellings.
DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Epoch seconds that a timestamp holds: 64-bit microseconds.
MIN_EPOCH_SECONDS = -9223372036854
MAX_EPOCH_SECONDS = 9223372036854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(text: Column | str) -> Column:
    """Text with leading and trailing spaces and tabs removed."""
    return F.trim(_col(text), F.lit(ASCII_BLANKS))


def digits_to_long(text: Column | str) -> Column:
    """ASCII digits fitting a signed 64-bit integer, else null (no trimming)."""
    text = _col(text)
    return F.when(text.rlike(DIGITS), text.try_cast("long"))


def id_from_text(text: Column | str) -> Column:
    """A CSV id: blanks trimmed, then ASCII digits fitting 64 bits, else null."""
    return digits_to_long(trim_blanks(text))


def decimal_from_text(text: Column | str) -> Column:
    """A finite decimal number such as '4', '4.0' or '-1' (blanks trimmed), else null.

    'NaN', 'four', '4,5', '' and null give null.
    """
    t = trim_blanks(text)
    value = F.when(t.rlike(DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def epoch_seconds_in_range(seconds: Column | str) -> Column:
    """True when epoch seconds can be held by a timestamp."""
    s = _col(seconds)
    return s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def json_number_to_double(text: Column | str) -> Column:
    """The text of a JSON number, or of a string holding one, as a finite double."""
    t = _col(text)
    value = F.when(t.rlike(JSON_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
