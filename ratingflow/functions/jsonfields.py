"""Exact JSON field typing on Spark's VARIANT type.

A message is parsed once with ``try_parse_json`` (broken, cut-off or empty
text gives null).  Each field's JSON type is then read from the variant, so a
bare integer, a quoted string of digits and a decimal number are told apart
exactly, which a text-only parse cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.parsing import digits_to_long, json_number_to_double

# Variant type names of JSON integers that fit 64 bits.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(value: Column) -> Column:
    """The JSON text as the first element of a VARIANT list that ends with a mark.

    The parser ignores what follows a complete value; in the list, such text
    breaks the list or moves the mark, which ``is_one_object`` then sees.  Several
    expressions read the result, so keep it in a column behind a generator:
    elsewhere the optimizer copies the parse into each of them.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]')))


def is_one_object(parsed: Column) -> Column:
    """Whether the parsed text was exactly one JSON object (false for null and broken text)."""
    only = ((F.try_variant_get(parsed, "$[1]", "string") == "end")
            & F.try_variant_get(parsed, "$[2]", "variant").isNull()
            & F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant")).startswith("OBJECT"))
    return F.coalesce(only, F.lit(False))


def field(parsed: Column, name: str) -> Column:
    """The top-level field of a parsed JSON object as a VARIANT (null if absent)."""
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def field_parts(parsed: Column, name: str) -> list[Column]:
    """Two columns per field, computed once: its JSON type and its text.

    The type is 'STRING', 'BIGINT', 'DECIMAL(2,1)', 'VOID' (JSON null),
    'OBJECT<...>', ... and null when the field is absent.  Later expressions
    read these plain columns instead of walking the variant again.
    """
    return [F.schema_of_variant(field(parsed, name)).alias(f"_t_{name}"),
            F.try_variant_get(parsed, f"$[0].{name}", "string").alias(f"_s_{name}")]


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _s(name: str) -> Column:
    return F.col(f"_s_{name}")


def is_present(name: str) -> Column:
    """The field exists and is not JSON null (after ``field_parts``)."""
    return _t(name).isNotNull() & (_t(name) != F.lit("VOID"))


def as_long(name: str) -> Column:
    """A JSON integer, or a string of ASCII digits, fitting 64 bits; else null."""
    return (F.when(_t(name).isin(*INTEGER_TYPES), _s(name).try_cast("long"))
            .when(_t(name) == F.lit("STRING"), digits_to_long(_s(name))))


def as_double(name: str) -> Column:
    """A finite JSON number, or a string holding one, as a double; else null."""
    t = _t(name)
    numeric = t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric | (t == F.lit("STRING")), json_number_to_double(_s(name)))


def as_string(name: str) -> Column:
    """A JSON string field, unescaped; null for any other JSON type."""
    return F.when(_t(name) == F.lit("STRING"), _s(name))
