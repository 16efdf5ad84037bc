"""Typed access to the top-level fields of a JSON object held in a string.

A payload is parsed once into ``map<string, variant>``: the map is NULL unless
the text starts with one JSON object (text after the object is ignored), and
each value keeps its JSON type, so wrong types, JSON nulls and absent fields
can be told apart without a Python UDF. The parser is strict: single quotes
and NaN/Infinity tokens make the payload malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Epoch milliseconds of the years 1 to 9999, the range of Spark's timestamps.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999
PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column) -> Column:
    """``map<string,variant>`` of the object's fields, NULL if ``text`` is not a JSON object."""
    return F.from_json(text, "map<string,variant>", PARSE_OPTIONS)


def field(obj: Column, name: str) -> Column:
    """The variant value of field ``name``; SQL NULL when the field is absent."""
    return F.try_element_at(obj, F.lit(name))


def kind(value: Column) -> Column:
    """JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null), OBJECT<..>, ...

    NULL when the field is absent.
    """
    return F.schema_of_variant(value)


def is_null(value_kind: Column) -> Column:
    return value_kind == F.lit("VOID")


def is_string(value_kind: Column) -> Column:
    return value_kind == F.lit("STRING")


def is_number(value_kind: Column) -> Column:
    return value_kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | value_kind.startswith("DECIMAL")


def as_text(value: Column) -> Column:
    """Text of a string or number variant (numbers as their text)."""
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column, value_kind: Column) -> Column:
    """Double of a JSON number or a string in JSON number syntax; NULL for anything else, or beyond a double's range."""
    number = (F.when(is_number(value_kind), F.try_variant_get(value, "$", "double"))
              .when(is_string(value_kind) & as_text(value).rlike(NUMBER), as_text(value).try_cast("double")))
    return F.when(F.abs(number) < float("inf"), number)


def as_epoch_millis(value: Column, value_kind: Column) -> Column:
    """Epoch milliseconds from a JSON number or numeric string; NULL for anything else or outside the years 1 to 9999."""
    text = as_text(value)
    from_text = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    millis = (F.when(is_number(value_kind), F.try_variant_get(value, "$", "double").try_cast("bigint"))
              .when(is_string(value_kind) & text.rlike(NUMBER), from_text))
    return F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis)


def only_fields(obj: Column, allowed: list[str] | tuple[str, ...]) -> Column:
    """True when every key of the object is one of ``allowed``."""
    extra = F.array_except(F.map_keys(obj), F.array(*[F.lit(n) for n in allowed]))
    return F.size(extra) == 0


def filter_barrier(df: DataFrame) -> DataFrame:
    """Stop Catalyst from pushing later filters into the projections that built ``df``.

    Filters on a generator's output stay above the generator, so re-emitting
    each row through ``explode`` of a one-element array (cheap, in generated
    code) keeps a filter on decoded fields from re-parsing the payload at the
    scan.
    """
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("_row")).select("_row.*")
