"""Whole-column statistics: one row per call, no grouping key.

Means divide an exact sum (DECIMAL, so neither rounding nor the order of the
partial sums matters) by the count, then convert to DOUBLE. Medians and
percentiles are exact and distributed (see :mod:`trxlens.operators.quantiles`);
an approximate percentile with a stated rank error is offered for columns too
large to rank.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trxlens.operators.quantiles import QuantileSpec, exact_quantiles_from_counts, median_spec, ranged_pairs

_EXACT_SUM = "decimal(38,0)"


def _numeric(df: DataFrame, column: str) -> None:
    if not isinstance(df.schema[column].dataType, T.NumericType):
        raise TypeError(f"column {column!r} is {df.schema[column].dataType.simpleString()}, not numeric")


def _exact_mean(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        total = F.sum(c.cast(_EXACT_SUM) if not isinstance(kind, T.DecimalType) else c)
        return F.try_divide(total.cast("double"), F.count(c).cast("double"))
    return F.avg(c)


def table_avg(df: DataFrame, column: str, name: str = "avg_value") -> DataFrame:
    """Arithmetic mean of the non-NULL values; NULL when there is none."""
    _numeric(df, column)
    return df.agg(_exact_mean(F.col(column), df.schema[column].dataType).alias(name))


def table_mean(df: DataFrame, column: str) -> DataFrame:
    """Synonym of :func:`table_avg`, under the column name ``mean_value``."""
    return table_avg(df, column, "mean_value")


def table_sum(df: DataFrame, column: str) -> DataFrame:
    """Exact sum of the non-NULL values; NULL (as in SQL) when there is none."""
    _numeric(df, column)
    return df.agg(F.sum(column).alias("sum_value"))


def table_max(df: DataFrame, column: str) -> DataFrame:
    """Largest non-NULL value; numbers, strings (by code point) and dates alike."""
    return df.agg(F.max(column).alias("max_value"))


def table_min(df: DataFrame, column: str) -> DataFrame:
    """Smallest non-NULL value; numbers, strings (by code point) and dates alike."""
    return df.agg(F.min(column).alias("min_value"))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_w"))


def table_median(df: DataFrame, column: str, method: str = "linear") -> DataFrame:
    """Exact median: the middle value, or the mean of the two middle values."""
    _numeric(df, column)
    spec = median_spec("median_value") if method == "linear" else QuantileSpec("median_value", Decimal("0.5"), method)
    return exact_quantiles_from_counts(_value_counts(df, column), column, "_w", [spec]).select("median_value")


def table_percentile(df: DataFrame, column: str, q: float | str | Decimal, method: str = "linear") -> DataFrame:
    """Exact percentile with ``q`` on a 0-100 scale, linearly interpolated by default."""
    _numeric(df, column)
    p = Decimal(str(q)) / Decimal(100)
    spec = QuantileSpec("percentile_value", p, method)
    return exact_quantiles_from_counts(_value_counts(df, column), column, "_w", [spec]).select("percentile_value")


def table_quantile_rank(df: DataFrame, column: str, p: float | str | Decimal) -> DataFrame:
    """Exact rank quantile with ``p`` in 0-1: the ``ceil(n p)``-th value, averaged at a boundary."""
    _numeric(df, column)
    spec = QuantileSpec("quantile_value", Decimal(str(p)), "rank")
    return exact_quantiles_from_counts(_value_counts(df, column), column, "_w", [spec]).select("quantile_value")


def table_percentile_approx(df: DataFrame, column: str, p: float, rank_error: float = 0.01) -> DataFrame:
    """A value of the column whose rank is within ``rank_error * n`` of ``p * n``.

    Spark's sketch guarantees a relative rank error of ``1 / accuracy``; ten
    times the needed accuracy keeps a margin.
    """
    accuracy = max(1, int(round(10.0 / rank_error)))
    return df.agg(F.percentile_approx(column, float(p), accuracy).alias("percentile_approx_value"))


def mean_by_position(df: DataFrame, position: int) -> DataFrame:
    """Mean of the column at zero-based ``position`` of the schema; it must be numeric."""
    if not 0 <= position < len(df.columns):
        raise IndexError(f"position {position} outside a schema of {len(df.columns)} columns")
    column = df.columns[position]
    _numeric(df, column)
    return table_avg(df, column, "mean_value")


def column_profile(df: DataFrame, column: str) -> DataFrame:
    """Count, sum, mean, minimum, maximum, median and first quartile in one row, one read.

    The column is reduced once to (value, count) pairs; the simple statistics
    and the exact quantiles are all computed from those pairs.
    """
    _numeric(df, column)
    kind = df.schema[column].dataType
    pairs = ranged_pairs(_value_counts(df, column), column)
    x, w = F.col(column), F.col("_w")
    # Integers sum exactly in DECIMAL(38,0) and return BIGINT; decimals keep their scale.
    if isinstance(kind, T.DecimalType):
        exact, sum_type = x.cast(T.DecimalType(38, kind.scale)), T.DecimalType(38, kind.scale)
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        exact, sum_type = x, T.DoubleType()
    else:
        exact, sum_type = x.cast(_EXACT_SUM), T.LongType()
    simple = pairs.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("value_count"),
        F.sum(exact * w).alias("_sum"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )
    specs = [median_spec("median_value"), QuantileSpec("p25_value", Decimal("0.25"), "linear")]
    quant = exact_quantiles_from_counts(pairs, column, "_w", specs)
    key = F.lit(0).alias("_row")
    both = simple.select(key, "*").join(F.broadcast(quant.select(key, "median_value", "p25_value")), "_row")
    return both.select(
        "value_count",
        F.col("_sum").cast(sum_type).alias("sum_value"),
        F.try_divide(F.col("_sum").cast("double"), F.col("value_count").cast("double")).alias("avg_value"),
        "min_value",
        "max_value",
        "median_value",
        "p25_value",
    )
