"""JSON objects read with declared field types, without converting between types.

A field counts only if its JSON value has the declared type: text stays text,
and a number in quotes, a text "NaN" or an object in a text field are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

def has_type(value: str, declared: str) -> Column:
    """Whether a variant column holds a JSON value of the declared SQL type."""
    found = F.schema_of_variant(value)
    if declared == "double":
        return (found == "DOUBLE") | found.startswith("DECIMAL") | (found == "BIGINT")
    return found == ("STRING" if declared == "string" else "BIGINT")


def typed(value: str, declared: str) -> Column:
    """A variant column's value in the declared SQL type; null if it has another type or does not fit."""
    return F.when(has_type(value, declared), F.try_variant_get(value, "$", declared))


def with_json_values(rows: DataFrame, text: str, schema: StructType) -> DataFrame:
    """``rows`` with ``_whole``, whether ``text`` is exactly one JSON object, and its values.

    Each field of ``schema`` has its untyped value in a variant column ``_field_<name>``,
    null where the field is absent or the text is not whole.
    """
    # Spark's parser stops at the end of the first value. Followed by the text's own hash
    # in one array, the object is known to be complete if the hash comes next.
    mark = F.xxhash64(text)
    untyped = ",".join(f"`{field.name}`:variant" for field in schema)
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")),
        f"array<struct<{untyped},_mark:bigint>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Exploding an array of one keeps later filters from being moved down and parsing again.
    parsed = rows.select("*", F.explode(F.array(parsed)).alias("_json"))
    whole = F.coalesce(F.get("_json", F.lit(1))["_mark"] == mark, F.lit(False))
    return parsed.select(*rows.columns, whole.alias("_whole"), *[
        F.when(whole, F.get("_json", F.lit(0))[field.name]).alias(f"_field_{field.name}") for field in schema])


def with_json_fields(rows: DataFrame, text: str, schema: StructType) -> DataFrame:
    """``rows`` with a column for each field of ``schema``, read from the JSON object in ``text``.

    Anything but exactly one JSON object gives nulls only: malformed or truncated
    text, an array, two objects, or an object with text behind it. Fields that
    the schema does not name are ignored.
    """
    return with_json_values(rows, text, schema).select(*rows.columns, *[
        typed(f"_field_{field.name}", field.dataType.simpleString()).alias(field.name) for field in schema])
