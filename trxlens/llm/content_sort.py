"""Exact duplicates by sorting contents, with DataFrame expressions only.

Sampled splitters deal normalised texts out by range, an external sort puts
equal texts next to each other, and neighbours are compared in full. A text
with many copies is dealt out in slices, whose results are put together from
the few counts that identified it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trxlens.session import cut_lineage

# A run of white space that is not already one space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# More copies than this, and than a 100,000th of all rows, are dealt out in slices: 100,000 texts at most.
_COPIES_TOGETHER = 10
_HOT_SHARE = 100_000
_SLICES = 1024


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), _UNEVEN_SPACE, " ")


def _sorted_groups(documents: DataFrame, carried: Column) -> DataFrame:
    """``row`` (the carried columns) with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    texts = documents.select(carried.alias("row"), F.col("doc_id").alias("id"), normalised("text").alias("body"))
    rows = texts.withColumn("sha", F.sha2("body", 256))
    enough = max(_COPIES_TOGETHER, documents.count() / _HOT_SHARE)
    ids = documents.select(F.col("doc_id").alias("id"), F.sha2(normalised("text"), 256).alias("sha"))
    hot = cut_lineage(ids.groupBy("sha").agg(F.min("id").alias("hot_id"), F.count("*").alias("hot_n")).where(F.col("hot_n") > enough))
    # At most _HOT_SHARE texts can each hold more than that share of the rows.
    dealt = rows.join(F.broadcast(hot), "sha", "left").withColumn(
        "slice", F.when(F.col("hot_n").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(_SLICES))).otherwise(F.lit(0))
    )
    # The splitters need only leading characters and a digest, however long the texts are.
    ranges = dealt.withColumn("head", F.substring("body", 1, 24)).repartitionByRange("head", "sha", "slice")
    same = Window.partitionBy("head", "sha", "slice", "body")
    first = same.orderBy(F.col("id").asc_nulls_last())
    marked = ranges.withColumns({"number": F.row_number().over(first), "least": F.min("id").over(same), "n": F.count("*").over(same)})
    keep_id = F.coalesce("hot_id", "least")
    return marked.select(
        "row",
        keep_id.alias("keep_id"),
        F.coalesce("hot_n", "n").alias("group_size"),
        ((F.col("number") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): the row that stays in its stead, and how many are equal.

    Texts are equal when they are identical after runs of ASCII white space
    became one space; NULL counts as empty. The smallest id stays; of rows that
    also share that id, one. A NULL id stays only where no equal text has an id.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    found = _sorted_groups(documents, F.col("doc_id"))
    return found.select(F.col("row").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The rows that :func:`exact_groups` keeps, with all their columns."""
    return _sorted_groups(documents, F.struct("*")).where("kept").select("row.*")
