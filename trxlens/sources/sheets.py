"""Header-first spreadsheet exports (CSV), kept as lines, read as strings in long form.

An export is a set of lines: line 1 is the header and names the columns,
every later non-empty line is a data row. Cells are split on every comma
(quotes have no meaning) and stay strings; a missing or empty cell is the
empty string, never NULL, and cells beyond the header are dropped.

Exports differ in width and layout, so the results are in long form, one row
per (sheet, data line, column): ``sheet_id, line_no, col_pos, col_name,
value``. Header rows are joined to their data lines by sheet; a sheet that
holds a third of all lines is a skewed join key on the data side, so such
sheets are found in one pass and salted (see
:func:`trxlens.operators.relational.equi_join`).
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.functions.parsing import MINUS_DIGITS
from trxlens.operators.relational import equi_join
from trxlens.session import cut_lineage

# Exports holding more than this share of all data lines are salted when lines meet their header.
HOT_SHEET_SHARE = 0.01


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("sheet_id", F.split("line", ",", -1).alias("_names"))


def _data(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).select(
        "sheet_id", "line_no", F.split("line", ",", -1).alias("_cells")
    )


def _with_header(data: DataFrame, per_sheet: DataFrame) -> DataFrame:
    """Data lines joined to their sheet's row; the lines of a very large export are spread over many tasks."""
    joined = equi_join(data, per_sheet, "sheet_id", "sheet_id", "inner", "_hs", hot_key_support=HOT_SHEET_SHARE)
    return joined.drop("_hs")


def sheet_cells(lines: DataFrame) -> DataFrame:
    """Every cell of every data line under its header column, in long form."""
    joined = _with_header(_data(lines), _headers(lines))
    exploded = joined.select("sheet_id", "line_no", "_cells", F.posexplode("_names").alias("_p", "col_name"))
    return exploded.select(
        "sheet_id",
        "line_no",
        (F.col("_p") + 1).cast("int").alias("col_pos"),
        "col_name",
        F.coalesce(F.get(F.col("_cells"), F.col("_p")), F.lit("")).alias("value"),
    )


def header_matches(lines: DataFrame, requested: Sequence[str]) -> DataFrame:
    """(sheet_id, col_pos, col_name) of the first header cell equal to each requested name."""
    names = sorted(set(requested))
    cells = _headers(lines).select("sheet_id", F.posexplode("_names").alias("_p", "col_name"))
    hits = cells.where(F.col("col_name").isin(names))
    return hits.groupBy("sheet_id", "col_name").agg((F.min("_p") + 1).cast("int").alias("col_pos"))


def sheet_select(lines: DataFrame, requested: Sequence[str]) -> DataFrame:
    """The requested columns of every sheet, matched exactly against its header, in header order.

    A name requested twice counts once; a header that repeats a name
    contributes only its first column; sheets with no match give no rows.
    """
    picks = header_matches(lines, requested).groupBy("sheet_id").agg(
        F.collect_list(F.struct("col_pos", "col_name")).alias("_picks")
    )
    joined = _with_header(_data(lines), picks)
    exploded = joined.select("sheet_id", "line_no", "_cells", F.explode("_picks").alias("_k"))
    return exploded.select(
        "sheet_id",
        "line_no",
        F.col("_k.col_pos").alias("col_pos"),
        F.col("_k.col_name").alias("col_name"),
        F.coalesce(F.get(F.col("_cells"), F.col("_k.col_pos") - 1), F.lit("")).alias("value"),
    )


def sheet_missing(lines: DataFrame, requested: Sequence[str]) -> DataFrame:
    """(sheet_id, sheet_name, missing_name): requested names that match no header cell of the sheet."""
    names = sorted(set(requested))
    headers = lines.where(F.col("line_no") == 1).select(
        "sheet_id", "sheet_name", F.split("line", ",", -1).alias("_names")
    )
    wanted = F.array(*[F.lit(n) for n in names])
    return headers.select(
        "sheet_id", "sheet_name", F.explode(F.array_except(wanted, F.col("_names"))).alias("missing_name")
    )


def sheet_select_lenient(lines: DataFrame, requested: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(matched columns as :func:`sheet_select`, missing names per sheet); warns with the missing names.

    Unknown names never fail the job. The warning lists the distinct missing
    names, a subset of the request, so the collected list is bounded by it.
    """
    missing = sheet_missing(lines, requested)
    names = [r[0] for r in missing.select("missing_name").distinct().limit(len(set(requested))).collect()]
    if names:
        warnings.warn(f"requested column(s) missing from some headers: {', '.join(sorted(names))}", stacklevel=2)
    return sheet_select(lines, requested), missing


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Header-first CSV files under ``path`` as the lines that this module works on.

    ``sheet_id`` is a file's location and ``line_no`` is 1 for its header; the
    other lines' numbers only tell them apart and keep their order.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    rows = text.select(
        F.col("_metadata.file_path").alias("sheet_id"),
        F.col("_metadata.file_name").alias("sheet_name"),
        # Orders the lines of a file: the bytes at which their split starts, then their place in it.
        F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at")).alias("_at"),
        F.col("value").alias("line"),
    )
    rows = cut_lineage(rows)
    first = rows.groupBy("sheet_id").agg(F.min("_at").alias("_first")).select(F.col("sheet_id").alias("_id"), "_first")
    # One header per file is found by its place, which no other line shares.
    joined = rows.join(first, (F.col("sheet_id") == F.col("_id")) & (F.col("_at") == F.col("_first")), "left")
    number = F.when(F.col("_id").isNotNull(), F.lit(1)).otherwise(F.col("_at.at") + 2)
    return joined.select("sheet_id", "sheet_name", number.cast("long").alias("line_no"), "line")


def column_profile(lines: DataFrame) -> DataFrame:
    """Per column name over all sheets: where it occurs and what its cells hold.

    The cells are reduced to counts per (name, value) before anything else is
    computed, so a name that every sheet has is spread over its values.
    """
    names = _headers(lines).select("sheet_id", F.explode(F.array_distinct("_names")).alias("col_name"))
    files = names.groupBy("col_name").agg(F.count(F.lit(1)).alias("file_count"))
    values = sheet_cells(lines).groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled, whole = F.col("value") != "", F.col("value").rlike(MINUS_DIGITS)
    cells = values.groupBy("col_name").agg(
        F.sum("n").alias("cell_count"),
        F.sum(F.when(filled, F.col("n"))).alias("filled_count"),
        F.sum(F.when(whole, F.col("n"))).alias("integer_count"),
        F.count_if(filled).alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    counts = [c for c in cells.columns if c != "col_name"]
    joined = files.join(cells, "col_name", "left")
    return joined.select("col_name", "file_count", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
