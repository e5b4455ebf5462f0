"""The shape of payload text: object, array, keys and value types."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from anemo.functions.times import as_col

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def as_one_element(text: Column) -> Column:
    """The text inside brackets, a JSON array of one element; null unless the text is one JSON value.

    JSON readers stop at the end of the first value and ignore what follows.
    Inside an array, following text is an error or a second element, unless a
    stray ``]`` ends the array first.  Inside an object it is an error or a
    second key, unless a stray ``}`` ends the object first.  Text that passes
    as the only value of both is a single JSON value.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(keys == F.array(F.lit("value")), F.concat(F.lit("["), text, F.lit("]")))


def _only(text: Column, element: str) -> Column:
    """The text read as one value of type ``element``; null if it is anything else."""
    found = F.from_json(as_one_element(text), f"array<{element}>", STRICT)
    return F.get(F.transform(F.array(found), lambda f: F.when(F.size(f) == 1, F.get(f, F.lit(0)))), F.lit(0))


def object_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object, case kept; null for anything else."""
    return F.map_keys(_only(as_col(text), "map<string,string>"))


def object_entries(text: Column | str) -> Column:
    """Top-level entries of a JSON object in order, each value as text; null for anything else."""
    return F.map_entries(_only(as_col(text), "map<string,string>"))


def array_length(text: Column | str) -> Column:
    """Element count of a valid JSON array; null for anything else."""
    length = F.size(_only(as_col(text), "array<string>"))
    return F.when(length >= 0, length)


def as_variant(text: Column | str) -> Column:
    """Payload text as a VARIANT, or null when it is not one valid JSON value."""
    inside = F.try_parse_json(as_one_element(as_col(text)))
    return F.when(F.variant_get(inside, "$[1]", "variant").isNull(), F.variant_get(inside, "$[0]", "variant"))


def object_fields(v: Column) -> Column:
    """The top-level fields of a variant object, each value a variant; null for anything else."""
    return F.when(variant_kind(v) == "OBJECT", F.try_variant_get(v, "$", "map<string,variant>"))


def variant_kind(v: Column) -> Column:
    """'OBJECT', 'ARRAY' or the scalar type name of a variant value."""
    schema = F.schema_of_variant(v)
    return F.when(schema.startswith("OBJECT"), "OBJECT").when(schema.startswith("ARRAY"), "ARRAY").otherwise(schema)


def field_type(v: Column, key: str) -> Column:
    """Type name of a top-level field: 'STRING', 'BIGINT', 'VOID' (JSON null)...

    Null when the key is absent.
    """
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(*NUMERIC_VARIANT_TYPES) | type_name.startswith("DECIMAL")


@contextmanager
def duplicate_keys_allowed(spark: SparkSession):
    """Build variant parses that accept duplicate object keys (the last wins).

    JSON objects may repeat a key and the payload parser keeps the last
    value; the variant parser rejects such text unless told otherwise.  The
    setting is captured when an expression is analysed, so it only needs to
    hold while the DataFrame is built, and is restored afterwards.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
