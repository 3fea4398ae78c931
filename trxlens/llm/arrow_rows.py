"""Arrow batches inside Spark tasks: small conversions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Texts of one slice stay below this many bytes in Python, unless a single text is longer.
SLICE_BYTES = 8 << 20


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for a function that yields dictionaries of columns (lists, numpy or Arrow arrays)."""
    spark_schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    assert isinstance(spark_schema, StructType)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in fn(batches):
            found = [columns[f.name] for f in arrow_schema]
            arrays = [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, type=f.type) for x, f in zip(found, arrow_schema)]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` column of each holds about ``SLICE_BYTES`` at most."""
    for batch in batches:
        step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.column(text).nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def document_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """The named columns of ``documents``, with NULL texts as empty ones."""
    return documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c == "text" else F.col(c) for c in columns])


def score_texts(documents: DataFrame, row: Column, score: Callable[[list[str]], dict], schema: str) -> DataFrame:
    """``row`` beside what ``score`` returns for the rows' texts (NULL as empty); ``schema`` names those columns."""
    rows = documents.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, "text"):
            yield score(batch.column("text").to_pylist()) | {"row": batch.column("row")}

    return map_batches(rows, run, StructType([StructField("row", rows.schema["row"].dataType), *_parse_datatype_string(schema)]))


def id_remainder(divisor: int) -> Column:
    """CRC-32 of ``doc_id`` as text, modulo ``divisor``: a fixed split of documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
