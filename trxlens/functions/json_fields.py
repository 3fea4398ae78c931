"""Typed reads of JSON text under a declared schema.

Spark's JSON reader coerces across JSON types: a number lands in a string
column as its text, and a quoted ``"123"`` may land in a numeric column. A
declared schema here means stricter rules: a field is taken only when its
JSON type fits the column (a JSON string for a string column, a JSON integer
that fits for an integral column), otherwise it is NULL. The line is parsed
once into a VARIANT and every field is read from it, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_VARIANT_TYPES = _INTEGRAL_VARIANT_TYPES + ("DOUBLE", "FLOAT")


def parse_object(line: str | Column) -> Column:
    """VARIANT of ``line`` when, apart from surrounding white space, it is one JSON object; else NULL."""
    text = F.col(line) if isinstance(line, str) else line
    trimmed = F.trim(text, F.lit(" \t\r\n\f\u000b"))
    # The parser ignores what follows a complete value. Inside an array that ends with a marker, whatever follows
    # the object is either an error or moves the marker.
    listed = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"~end~"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == "~end~") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(trimmed.startswith("{") & alone, F.try_variant_get(listed, "$[0]", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, the last value counting; Spark's parser rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def typed_field(v: Column, name: str, data_type: T.DataType) -> Column:
    """Field ``name`` of the object ``v`` when its JSON type fits ``data_type``; else NULL."""
    path = _path(name)
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    if isinstance(data_type, T.StringType):
        fits = kind == F.lit("STRING")
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        fits = kind.isin(*_INTEGRAL_VARIANT_TYPES)
    elif isinstance(data_type, T.BooleanType):
        fits = kind == F.lit("BOOLEAN")
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        fits = kind.isin(*_FLOAT_VARIANT_TYPES) | kind.startswith("DECIMAL")
    elif isinstance(data_type, T.DecimalType):
        fits = kind.isin(*_INTEGRAL_VARIANT_TYPES) | kind.startswith("DECIMAL")
    else:
        # Dates, timestamps and nested types follow the variant's own casts.
        return F.try_variant_get(v, path, data_type.simpleString())
    return F.when(fits, F.try_variant_get(v, path, data_type.simpleString()))


def typed_fields(v: Column, schema: T.StructType) -> list[Column]:
    """One column per field of ``schema``, read from the object ``v`` by exact key name."""
    return [typed_field(v, f.name, f.dataType).alias(f.name) for f in schema.fields]
