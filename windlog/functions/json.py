"""Decoding and strict typing of JSON log payloads.

The payload is parsed once into a VARIANT; each field is then taken only when
its JSON type matches the declared one, so a number never becomes text and a
quoted number never becomes an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windlog.schemas import INT_FIELDS, LOG_FIELDS

# Variant type names of JSON integers, narrowest first.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

_END = "end of payload"


def decode_text(value: Column) -> Column:
    """Binary payload as UTF-8 text, byte for byte; NULL stays NULL."""
    return value.cast("string")


def once(expression: Column) -> Column:
    """The expression, marked as non-deterministic by an always-true test of the task's partition id.

    Catalyst then neither copies it into every expression that uses it nor pushes a predicate on a parsed field below
    it: either way, every payload would be parsed again.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), expression)


def parse_pair(json_str: Column) -> Column:
    """JSON text parsed as the first of two elements of a list, for :func:`whole_value`; NULL when that isn't valid JSON.

    The parser stops after the first value, so if anything comes after it in the text, the second element isn't where
    it belongs. Give the pair a projection of its own, as it is read more than once.
    """
    return once(F.try_parse_json(F.concat(F.lit("["), json_str, F.lit(f', "{_END}"]'))))


def whole_value(pair: Column, data_type: str = "variant") -> Column:
    """The parsed text as ``data_type``, or NULL when it was not one valid JSON value of that type."""
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _END, F.try_variant_get(pair, "$[0]", data_type))


def parse_variant(json_str: Column) -> Column:
    """JSON text as a VARIANT, or NULL when the text is not one valid JSON value."""
    return whole_value(parse_pair(json_str))


def log_members(pair: Column) -> Column:
    """The members of a parsed object that are log fields, as a struct of VARIANTs; NULL for any other payload."""
    return once(whole_value(pair, f"struct<{', '.join(f'`{f.name}`: variant' for f in LOG_FIELDS.fields)}>"))


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _typed(member: Column, name: str) -> Column:
    """A member when its JSON type is that of the log field ``name``: a string, or an integer within 32 bits; else NULL."""
    kind = F.schema_of_variant(member)
    if name in INT_FIELDS:
        return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(member, "$", "int"))
    return F.when(kind == "STRING", F.try_variant_get(member, "$", "string"))


def log_fields(v: Column) -> list[Column]:
    """The six declared log fields taken from a parsed payload, in schema order.

    A payload that is not a JSON object has no members, so every field is NULL.
    """
    return [_typed(_member(v, f.name), f.name).alias(f.name) for f in LOG_FIELDS.fields]


def member_fields(members: Column) -> list[Column]:
    """The same six fields taken from :func:`log_members`."""
    return [_typed(members[f.name], f.name).alias(f.name) for f in LOG_FIELDS.fields]


def to_log_json(*, keep_nulls: bool = False) -> Column:
    """The six fields as one JSON object, in schema order.

    NULL fields are left out unless ``keep_nulls`` is set.
    """
    s = F.struct(*[F.col(f.name) for f in LOG_FIELDS.fields])
    if keep_nulls:
        return F.to_json(s, {"ignoreNullFields": "false"})
    return F.to_json(s)
