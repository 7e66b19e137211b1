"""Typed fields out of JSON text, with the JSON type of each value checked.

Text is parsed once into a VARIANT. Wrapping it in ``[ ... ]`` and
requiring exactly one element makes trailing text or a second object a
parse failure, so only a single complete JSON value is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads wholly as a decimal number, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_single_json(text: Column | str) -> Column:
    """VARIANT of text holding exactly one JSON value, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(F.size(items) == 1, F.element_at(items, 1))


def json_type(v: Column) -> Column:
    """Type name of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    ARRAY<...>, OBJECT<...> or VOID for JSON null; null for a missing value."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT<"), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The value of one key of a JSON object, as VARIANT (null when absent)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL("), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def number_text(v: Column, allow_text: bool = True) -> Column:
    """Decimal text of a JSON number, or of a JSON string that reads wholly as
    a decimal number when ``allow_text``; null for anything else."""
    raw = F.try_variant_get(v, "$", "string")
    ok = is_number(v) | (is_string(v) & raw.rlike(DECIMAL_TEXT)) if allow_text else is_number(v)
    return F.when(ok, raw)


def double_field(v: Column, allow_text: bool = True) -> Column:
    return number_text(v, allow_text).try_cast("double")


def _has_zero_fraction(text: Column) -> Column:
    """Whether decimal text stands for a whole number, judged by its digits: a cast would round tiny fractions."""
    part = lambda group: F.regexp_extract(text, r"^[+-]?([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z", group)
    fraction = F.rtrim(part(2), F.lit("0"))
    digits = F.concat(part(1), fraction)
    last = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(F.nullif(part(3), F.lit("")), F.lit("0")).try_cast("int")
    return (last == "") | (F.length(fraction) - exponent <= F.length(digits) - F.length(last))


def whole_field(v: Column, allow_text: bool = True) -> Column:
    """Bigint of a number with a zero fraction (12.0 is 12; 12.5 is null)."""
    def whole(text: Column) -> Column:
        return F.when(_has_zero_fraction(text), text.try_cast("decimal(38,18)").try_cast("bigint"))
    # As a lambda's variable, the text is worked out once and not at each place that uses it.
    return F.get(F.transform(F.array(number_text(v, allow_text)), whole), F.lit(0))


def string_field(v: Column) -> Column:
    """Text of a JSON string, byte for byte; null for any other JSON type."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))
