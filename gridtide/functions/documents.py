"""Strict parsing of JSON response bodies."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.arrays import bind

# Random, so that a body cannot spoof the sentinel to hide trailing content.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in variants, keeping the last value as struct parsing does.

    Spark rejects such objects by default and only exposes this as a session-level setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_json_object(body: Column, fields: Sequence[str]) -> Column:
    """Parse the declared fields, returning null unless the body is exactly one JSON object.

    Spark stops after the first JSON value and ignores trailing content. Wrapping the body in an
    array that ends with a sentinel forces the parser to consume the entire body.
    """
    fields_ddl = ", ".join([*fields, f"{_END_SENTINEL}: boolean"])
    wrapped = F.concat(
        F.lit('{"items":['), body, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"items array<struct<{fields_ddl}>>, corrupt string", _STRICT_JSON
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        is_valid = (
            envelope["corrupt"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(items, 0))

    return bind(parsed, unwrap)


def is_json_object(body: Column) -> Column:
    """Check whether the body is a single valid JSON object, regardless of its fields."""
    return _parse_json_object(body, []).isNotNull()


def parse_data_records(body: Column, record_type: str) -> Column:
    """Parse the ``data`` array: empty if it is missing or null, null if the body is malformed.

    ``record_type`` is ``variant``, a struct, or a map if duplicate keys must be preserved.
    """

    def is_object(record: Column) -> Column:
        if record_type == "variant":
            return record.try_cast("struct<>").isNotNull()
        return record.isNotNull()

    def extract_records(document: Column) -> Column:
        data = F.coalesce(document["data"], F.array())
        return F.when(document.isNotNull() & F.forall(data, is_object), data)

    return bind(
        _parse_json_object(body, [f"data: array<{record_type}>"]), extract_records
    )


def parse_typed_records(body: Column, schema: str) -> Column:
    """Return :func:`parse_data_records` as structs, nulling fields that do not match ``schema``.

    A mismatched field fails the direct parse; only then is the body reparsed as variants.
    """
    fallback = F.transform(
        parse_data_records(body, "variant"), lambda record: record.try_cast(schema)
    )
    return F.coalesce(parse_data_records(body, schema), fallback)


def members(value: Column) -> Column:
    """Cast a variant object to a map of field name to variant, or null if it is not an object."""
    return value.try_cast("map<string, variant>")


def get_variant_field(value: Column, path: Sequence[str]) -> Column:
    """Return the nested variant field at ``path``, or null if it does not exist."""
    if all(name.isascii() and name.isidentifier() for name in path):
        return F.try_variant_get(value, ".".join(["$", *path]), "variant")
    # JSON paths cannot express every field name. Map lookups can, but copy each object's fields.
    for name in path:
        value = F.try_element_at(members(value), F.lit(name))
    return value


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return a variant's string value, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
