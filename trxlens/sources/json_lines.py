"""JSON Lines: typed reads under a given schema, inferred reads, views and nested paths.

Two ways to read, for two needs:

* With a declared schema, every line is parsed once into a VARIANT and each
  field is taken by exact key only when its JSON type fits the column
  (:mod:`trxlens.functions.json_fields`). A line that is not one JSON object
  keeps a row with all fields NULL and the line itself in ``corrupt_record``,
  so nothing disappears silently; blank lines give no row.
* Without a schema, Spark's JSON reader infers one (top-level fields sorted by
  name), as an exploratory read of unknown files.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trxlens.functions.json_fields import allow_repeated_keys, parse_object, typed_fields
from trxlens.sources.delimited import read_lines

_BLANK = r"^\s*$"


def _schema(schema: T.StructType | str) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def parse_json_lines(
    lines: DataFrame, schema: T.StructType | str, line_col: str = "value", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows under ``schema`` from a column of JSON text, plus ``corrupt_record``.

    Blank lines give no row. A line that is, apart from surrounding white
    space, one JSON object gives its fields (``corrupt_record`` NULL);
    any other line gives NULL fields and the line as stored in
    ``corrupt_record``. Columns named in ``keep`` (such as a line id) are
    carried in front. Of a repeated key the last value counts.
    """
    allow_repeated_keys(lines.sparkSession)
    struct = _schema(schema)
    text = F.col(line_col)
    nonblank = lines.where(~text.rlike(_BLANK))
    parsed = nonblank.select(*keep, text.alias("_line"), parse_object(text).alias("_v"))
    return parsed.select(
        *keep,
        *typed_fields(F.col("_v"), struct),
        F.when(F.col("_v").isNull(), F.col("_line")).alias("corrupt_record"),
    )


def split_readable(parsed: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(readable rows without ``corrupt_record``, unreadable lines with the ``keep`` columns)."""
    good = parsed.where(F.col("corrupt_record").isNull()).drop("corrupt_record")
    bad = parsed.where(F.col("corrupt_record").isNotNull()).select(*keep, F.col("corrupt_record").alias("line"))
    return good, bad


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON Lines files under a given schema, without inferring one; see :func:`parse_json_lines`."""
    return parse_json_lines(read_lines(spark, path), schema)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files with an inferred schema (top-level fields in name order)."""
    return spark.read.json(path)


def register_json_view(
    spark: SparkSession, path: str, name: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Name a JSON Lines file as a session view (nothing is persisted) and return the view's rows."""
    df = read_json_inferred(spark, path) if schema is None else json_scan(spark, path, schema)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def select_path(df: DataFrame, key_cols: tuple[str, ...], path: str, alias: str) -> DataFrame:
    """Key columns plus a dotted path; through an array of structs it yields an array, never rows."""
    return df.select(*key_cols, F.col(path).alias(alias))


def _typed_paths(value) -> Iterator[tuple[str, str]]:
    """(path, JSON type) of all that a decoded object holds; numbers arrive as their type's name."""
    open_ = [("", value)]
    while open_:
        path, value = open_.pop()
        if isinstance(value, _Number):
            yield path, value.kind
        elif isinstance(value, dict):
            if path:
                yield path, "object"
            open_ += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            yield path, "array"
            open_ += [(f"{path}[]", inner) for inner in value]
        else:
            yield path, "null" if value is None else "boolean" if isinstance(value, bool) else "string"


@dataclass(frozen=True)
class _Number:
    kind: str


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=lambda _: _Number("integer"), parse_float=lambda _: _Number("decimal"), parse_constant=_no_constant
)


def _line_paths(line: str) -> set[tuple[str, str]]:
    """The distinct (path, type) pairs of a line that is one JSON object; none for any other line."""
    try:
        value = _DECODER.decode(line.strip(" \t\r\n\f\v"))
        return set(_typed_paths(value)) if isinstance(value, dict) else set()
    except (ValueError, RecursionError):
        return set()


def field_inventory(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every field path of JSON Lines with each JSON type found there: ``path, json_type, line_count``.

    Nested fields have dotted paths, array elements end in ``[]``. Numbers
    are told apart by how they are written, which typed readers no longer
    show, so the lines are walked in Python; each batch is counted before
    anything is shuffled. Lines that are not one JSON object, or are nested
    beyond Python's recursion limit, give nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(pair for line in batch[line_col].dropna() for pair in _line_paths(line))
            # Unpaired surrogates cannot be stored as text.
            rows = [(path.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), kind, n) for (path, kind), n in found.items()]
            yield pd.DataFrame(rows, columns=["path", "json_type", "line_count"])

    counted = lines.select(line_col).mapInPandas(count, "path string, json_type string, line_count long")
    return counted.groupBy("path", "json_type").agg(F.sum("line_count").alias("line_count"))
