"""Payload decoding and parsing.

The hub delivers each message body as raw JSON bytes.  Casting the bytes to a
string reads them as UTF-8; the base64 seen in notebook displays is only how
binary is rendered, so a payload is never base64-decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from anemo.functions.jsonshape import as_one_element
from anemo.functions.times import as_col, utc_date
from anemo.schemas import READING_SCHEMA

# Malformed input yields nulls instead of failing the job; single quotes and
# bare NaN are malformed, as JSON has it.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted reading times: 'yyyy-MM-dd HH:mm:ss', or ISO 8601 with 'T' and 'Z' and an optional fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d+)?Z)$"


def decode_payload(payload: Column | str) -> Column:
    """Payload bytes as UTF-8 text; null stays null, empty gives ''."""
    return as_col(payload).cast("string")


def reading_time(text: Column) -> Column:
    """Reading-time text as an instant, UTC whatever the session zone; null if unreadable."""
    utc = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(TIME_TEXT_PATTERN), utc.try_cast("timestamp"))


def parse_reading(text: Column | str, schema: StructType = READING_SCHEMA) -> Column:
    """Parse payload text as one JSON object against the declared schema.

    Keys are case-sensitive and extra keys are ignored.  A field of the wrong
    type (a quoted number, unreadable time text) is null while the other
    fields survive; null, empty, malformed and non-object text, JSON arrays
    included, give all fields null.  Times may be ``yyyy-MM-dd HH:mm:ss`` or
    ISO 8601 with an optional fraction and ``Z``.
    """
    times = {f.name for f in schema if isinstance(f.dataType, TimestampType)}
    raw = StructType([StructField(f.name, StringType() if f.name in times else f.dataType) for f in schema])

    def fields(found: Column) -> Column:
        row = F.when(F.size(found) == 1, F.get(found, F.lit(0)))
        return F.transform(F.array(row), lambda r: F.struct(*[
            (reading_time(r[f.name]) if f.name in times else r[f.name]).alias(f.name) for f in schema
        ]))

    # The lambdas bind the parsed value, so that the text is parsed once.
    parsed = F.transform(F.array(F.from_json(as_one_element(as_col(text)), ArrayType(raw), JSON_OPTIONS)), fields)
    return F.get(F.get(parsed, F.lit(0)), F.lit(0))


def partition_date(ts: Column | str) -> Column:
    """The partition day of a reading: the UTC day of its device time."""
    return utc_date(ts)
