"""Sensor lists of a location, landed as raw JSON text.

The raw text is normally an array of ``{id, name, parameter}`` objects, but its
elements can be NULL, strings, numbers, arrays or objects without an id, and the text
itself can be NULL, a bare object or not JSON at all. An object may name a key twice; the
last value counts. Every JSON string is marked before parsing, so that the text of an object
and a string that looks like one stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_ENTRY = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)
SENSOR_LIST = T.ArrayType(SENSOR_ENTRY)


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


STRING_BODY = r'((?:[^"\\]++|\\.)*+)"'
MARK = "~"


def _value(marked: Column) -> Column:
    """A marked JSON value as a variant; NULL for JSON null."""
    quoted = F.to_json(F.array(F.substring(marked, 2, 2**31 - 1)))
    as_text = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    plain = F.regexp_replace(marked, f'"{MARK}{STRING_BODY}', '"$1"')
    return F.try_parse_json(F.when(marked.startswith(MARK), as_text).otherwise(plain))


def _entries(raw_text: Column) -> Column:
    """``array<struct<id, name>>`` of the objects with an id in a JSON array; NULL for any other text.

    The parser passes over what follows a complete value. So the text is read inside an array and
    inside an object: whatever closes one of them early is an error in the other.
    """
    marked = F.regexp_replace(raw_text, f'"{STRING_BODY}', f'"{MARK}$1"')
    outer = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<string>", STRICT)
    whole = F.from_json(F.concat(F.lit('{"v":'), marked, F.lit("}")), "v string", STRICT)["v"]
    is_list = (F.size(outer) == 1) & whole.startswith("[")
    elements = F.from_json(F.when(is_list, whole), "array<string>", STRICT)
    fields = F.transform(
        F.filter(elements, lambda e: e.startswith("{")),
        lambda e: F.from_json(e, f"`{MARK}id` string, `{MARK}name` string", STRICT),
    )
    return F.transform(
        F.filter(fields, lambda e: e[f"{MARK}id"].isNotNull()),
        lambda e: F.struct(_value(e[f"{MARK}id"]).alias("id"), _value(e[f"{MARK}name"]).alias("name")),
    )


def clean_sensor_list(raw_text: Column) -> Column:
    """Compact JSON array of ``{"id", "name"}`` for every object element with a non-NULL id.

    Order is kept; other fields are dropped; ``name`` is JSON null when absent. NULL
    text, text that is not JSON, or JSON that is not an array gives ``[]``.
    """

    def as_object(entry: Column) -> Column:
        return F.concat(
            F.lit('{"id":'),
            F.to_json(entry["id"]),
            F.lit(',"name":'),
            F.coalesce(F.to_json(entry["name"]), F.lit("null")),
            F.lit("}"),
        )

    kept = F.transform(_entries(raw_text), as_object)
    return F.coalesce(F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]")), F.lit("[]"))


def sensor_entries(text: Column) -> Column:
    """``array<struct<id bigint, name string>>`` of the object elements whose id is a number.

    Works on raw or cleaned text; an empty, NULL or non-array list gives an empty array.
    """
    entries = F.transform(
        _entries(text),
        lambda e: F.struct(
            F.try_variant_get(e["id"], "$", "bigint").alias("id"),
            F.try_variant_get(e["name"], "$", "string").alias("name"),
        ),
    )
    numbered = F.filter(entries, lambda e: e["id"].isNotNull())
    return F.coalesce(numbered, F.array().cast(SENSOR_LIST))


def parse_sensor_list(df: DataFrame, column: str = "sensors") -> Column:
    """A stored sensor list as ``array<struct<id, name>>``, whether kept as text or as an array."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return sensor_entries(F.col(column))
    if isinstance(dtype, T.ArrayType):
        as_entries = F.transform(
            F.col(column),
            lambda e: F.struct(e["id"].cast("bigint").alias("id"), e["name"].cast("string").alias("name")),
        )
        return F.coalesce(
            F.filter(as_entries, lambda e: e["id"].isNotNull()), F.array().cast(SENSOR_LIST)
        )
    raise TypeError(f"column {column!r} holds {dtype.simpleString()}, not a sensor list")
