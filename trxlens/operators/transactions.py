"""Metrics over a transaction log: recent-window counts, totals, medians and busy slots.

A transaction record carries a client code, a city, an integer amount in the
smallest currency unit, and its date and time of day as text. Every metric
here is a DataFrame function over such records: it adds a parsed date and/or
time, keeps the rows of a window and aggregates. Nothing leaves the JVM and
nothing is collected; the aggregations combine partially on the map side, so
a client that holds a third of the log costs no more than any other.

Window rule: a row is recent when its date is strictly after ``as_of - days``.
With ``days = 7`` that is the as-of day and the six before it. There is no
upper bound: future-dated rows count.

Bad-row policy (``on_bad``): ``"raise"`` fails the job on a date (or time)
that cannot be read, ``"drop"`` leaves such rows out, ``"keep"`` keeps them
with a NULL date (or key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trxlens.functions.parsing import date_key, date_to_key, slot_of_hour, time_key, trx_date, trx_hour, year_floor_text
from trxlens.operators.quantiles import QuantileSpec, exact_quantiles_from_counts, join_null_safe, median_spec, ranged_pairs

# Field order of a transaction record as JSON schema inference gives it.
TRX_FIELDS = ("CLT_COD", "CTY_NAM", "TRX_AMT", "TRX_DAT", "TRX_TIM")
TRX_JSON_SCHEMA = T.StructType(
    [
        T.StructField("CLT_COD", T.StringType()),
        T.StructField("CTY_NAM", T.StringType()),
        T.StructField("TRX_AMT", T.LongType()),
        T.StructField("TRX_DAT", T.StringType()),
        T.StructField("TRX_TIM", T.StringType()),
    ]
)
# The declared five-field layout of a transaction export, every field required.
TRX_DECLARED_SCHEMA = T.StructType(
    [
        T.StructField("TRX_DAT", T.StringType(), False),
        T.StructField("TRX_TIM", T.StringType(), False),
        T.StructField("CLT_COD", T.StringType(), False),
        T.StructField("TRX_AMT", T.IntegerType(), False),
        T.StructField("CTY_NAM", T.StringType(), False),
    ]
)
TRX_DECLARED_DDL = "TRX_DAT STRING, TRX_TIM STRING, CLT_COD STRING, TRX_AMT INT, CTY_NAM STRING"

SLOTS_PER_DAY = 12
SLOT_HOURS = 2
_POLICIES = ("raise", "drop", "keep")


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _check_policy(on_bad: str) -> None:
    if on_bad not in _POLICIES:
        raise ValueError(f"on_bad must be one of {_POLICIES}, got {on_bad!r}")


def _apply_policy(df: DataFrame, parsed: Column, raw: str, out: str, on_bad: str, what: str) -> DataFrame:
    if on_bad == "keep":
        return df.withColumn(out, parsed)
    df = df.withColumn(out, parsed)
    if on_bad == "drop":
        return df.where(F.col(out).isNotNull())
    message = F.concat(F.lit(f"unreadable transaction {what}: "), F.coalesce(F.col(raw), F.lit("NULL")))
    return df.where(F.when(F.col(out).isNull(), F.raise_error(message)).isNull())


def _date_of(df: DataFrame, date_col: str) -> Column:
    kind = df.schema[date_col].dataType
    if isinstance(kind, T.DateType):
        return F.col(date_col)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(date_col))
    return trx_date(date_col)


def _hour_and_key(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    kind = df.schema[time_col].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        c = F.col(time_col)
        return F.hour(c), F.hour(c) * 10000 + F.minute(c) * 100 + F.second(c).cast("int")
    return trx_hour(time_col), time_key(time_col)


def normalize_date(df: DataFrame, on_bad: str = "raise", date_col: str = "TRX_DAT", out: str = "trx_date") -> DataFrame:
    """Add a comparable calendar date, read from the date text whatever its separators.

    A DATE column passes through and a timestamp gives its date, so partition
    pruning and Parquet filters on a real date column stay intact.
    """
    _check_policy(on_bad)
    return _apply_policy(df, _date_of(df, date_col), date_col, out, on_bad, "date")


def normalize_time(df: DataFrame, on_bad: str = "raise", time_col: str = "TRX_TIM", out: str = "time_key") -> DataFrame:
    """Add an ``HHmmss`` integer time-of-day key, read from the time text whatever its separators."""
    _check_policy(on_bad)
    return _apply_policy(df, _hour_and_key(df, time_col)[1], time_col, out, on_bad, "time")


def cutoff_date(as_of: dt.date | str, days: int) -> dt.date:
    """The last excluded day of an ``days``-day window ending on ``as_of``."""
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    return _as_date(as_of) - dt.timedelta(days=days)


def recent_window(
    df: DataFrame,
    as_of: dt.date | str,
    days: int,
    on_bad: str = "raise",
    date_col: str = "TRX_DAT",
    out: str = "trx_date",
) -> DataFrame:
    """Rows dated strictly after ``as_of - days``, with the parsed date added; no upper bound."""
    _check_policy(on_bad)
    cutoff = cutoff_date(as_of, days)
    if on_bad == "drop" and isinstance(df.schema[date_col].dataType, T.StringType):
        # An exact superset of the window that the Parquet scan can use to
        # skip row groups of earlier years, then the window itself on the
        # integer date key; the DATE column is built for the kept rows only.
        df = df.where(F.col(date_col) >= F.lit(year_floor_text(cutoff.year)))
        df = df.where(date_key(date_col) > F.lit(date_to_key(cutoff)))
        return df.withColumn(out, trx_date(date_col))
    dated = normalize_date(df, on_bad, date_col, out)
    return dated.where(F.col(out) > F.lit(cutoff))


def time_range(
    df: DataFrame, start: int, end: int, on_bad: str = "raise", time_col: str = "TRX_TIM", out: str = "time_key"
) -> DataFrame:
    """Rows whose ``HHmmss`` time key lies in ``[start, end)``, with the key added."""
    keyed = normalize_time(df, on_bad, time_col, out)
    return keyed.where((F.col(out) >= F.lit(start)) & (F.col(out) < F.lit(end)))


def with_slot(df: DataFrame, on_bad: str = "raise", time_col: str = "TRX_TIM", out: str = "slot") -> DataFrame:
    """Add the two-hour slot of the day (0-11) of each row."""
    _check_policy(on_bad)
    hour, _ = _hour_and_key(df, time_col)
    return _apply_policy(df, slot_of_hour(hour, SLOT_HOURS), time_col, out, on_bad, "time")


# ---------------------------------------------------------------------------
# Whole-window metrics. Each takes the rows of a window and returns one row.


def trade_count(window_rows: DataFrame) -> DataFrame:
    """Number of rows, repeated rows each time; 0 for an empty window."""
    return window_rows.agg(F.count(F.lit(1)).alias("trx_count"))


def amount_sum(window_rows: DataFrame, amount_col: str = "TRX_AMT") -> DataFrame:
    """Exact total of the non-NULL amounts, in the amounts' sum type; 0, not NULL, for an empty window."""
    return window_rows.agg(F.coalesce(F.sum(amount_col), F.lit(0)).alias("amount_sum"))


def amount_median(window_rows: DataFrame, amount_col: str = "TRX_AMT", name: str = "amount_median") -> DataFrame:
    """Exact median of the non-NULL amounts; NULL for an empty window."""
    counts = window_rows.where(F.col(amount_col).isNotNull()).groupBy(amount_col).agg(F.count(F.lit(1)).alias("_w"))
    return exact_quantiles_from_counts(counts, amount_col, "_w", [median_spec(name)]).select(name)


def mean_daily_amount(window_rows: DataFrame, days: int, amount_col: str = "TRX_AMT") -> DataFrame:
    """Total amount divided by the ``days`` requested, not by the active days."""
    if days < 1:
        raise ValueError("days must be at least 1")
    total = F.coalesce(F.sum(amount_col), F.lit(0)).cast("double")
    return window_rows.agg((total / F.lit(float(days))).alias("mean_daily_amount"))


def mean_daily_count(window_rows: DataFrame, days: int) -> DataFrame:
    """Row count divided by the ``days`` requested; 0.0 for an empty window."""
    if days < 1:
        raise ValueError("days must be at least 1")
    return window_rows.agg((F.count(F.lit(1)).cast("double") / F.lit(float(days))).alias("mean_daily_count"))


def mean_per_trade(window_rows: DataFrame, amount_col: str = "TRX_AMT") -> DataFrame:
    """Mean amount per transaction with an amount; NULL when there is none."""
    return window_rows.agg(
        F.try_divide(F.sum(amount_col).cast("double"), F.count(amount_col).cast("double")).alias("mean_per_trade")
    )


def daily_amount(window_rows: DataFrame, amount_col: str = "TRX_AMT", date_col: str = "trx_date") -> DataFrame:
    """Total amount per active day; NULL for a day whose amounts are all NULL."""
    return window_rows.groupBy(date_col).agg(F.sum(amount_col).alias("amount_sum"))


def daily_count(window_rows: DataFrame, date_col: str = "trx_date") -> DataFrame:
    """Rows per active day, NULL amounts included."""
    return window_rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("trx_count"))


def daily_median_amount(window_rows: DataFrame, amount_col: str = "TRX_AMT", date_col: str = "trx_date") -> DataFrame:
    """Exact median amount per active day; NULL for a day with only NULL amounts."""
    triples = window_rows.groupBy(date_col, amount_col).agg(F.count(F.lit(1)).alias("_w"))
    triples = ranged_pairs(triples, amount_col, [date_col])
    days = triples.select(date_col).distinct()
    counts = triples.where(F.col(amount_col).isNotNull())
    med = exact_quantiles_from_counts(
        counts, amount_col, "_w", [median_spec("amount_median")], [date_col]
    )
    return join_null_safe(days, med.drop("n"), [date_col], "left")


# ---------------------------------------------------------------------------
# Two-hour slots of the day, pooled over days.


def _slot_count_array(slot: Column) -> Column:
    """Aggregate: an array of the row count in each slot 0-11, zeros included."""
    return F.array(*[F.count_if(slot == F.lit(i)) for i in range(SLOTS_PER_DAY)])


def _top_slots(counts: Column, k: int) -> Column:
    """The ``k`` busiest slots of a count array, busiest first, the lower slot first on ties."""
    keyed = F.transform(counts, lambda c, i: F.struct((-c).alias("neg"), i.alias("slot")))
    return F.slice(F.array_sort(keyed), 1, k)


def slot_counts(window_rows: DataFrame, slot_col: str = "slot") -> DataFrame:
    """Exactly twelve rows (slot, trx_count), zeros included, from one pass over the rows."""
    counts = window_rows.agg(_slot_count_array(F.col(slot_col)).alias("_c"))
    return counts.select(F.posexplode("_c").alias("slot", "trx_count")).select(
        F.col("slot").cast("int").alias("slot"), F.col("trx_count").cast("long").alias("trx_count")
    )


def top_slots(window_rows: DataFrame, k: int = 3, slot_col: str = "slot") -> DataFrame:
    """The ``k`` busiest slots (rank, slot, trx_count); empty slots may be chosen."""
    if not 1 <= k <= SLOTS_PER_DAY:
        raise ValueError(f"k must lie in 1..{SLOTS_PER_DAY}")
    counts = window_rows.agg(_slot_count_array(F.col(slot_col)).alias("_c"))
    return _explode_top(counts.select(_top_slots(F.col("_c"), k).alias("_t")), [])


def _explode_top(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    return frame.select(*keys, F.posexplode("_t").alias("_pos", "_s")).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_s.slot").cast("int").alias("slot"),
        (-F.col("_s.neg")).cast("long").alias("trx_count"),
    )


def slot_counts_by(window_rows: DataFrame, keys: Sequence[str], slot_col: str = "slot") -> DataFrame:
    """Twelve rows per key value with rows in the window, (keys..., slot, trx_count)."""
    counts = window_rows.groupBy(*keys).agg(_slot_count_array(F.col(slot_col)).alias("_c"))
    return counts.select(*keys, F.posexplode("_c").alias("slot", "trx_count")).select(
        *keys, F.col("slot").cast("int").alias("slot"), F.col("trx_count").cast("long").alias("trx_count")
    )


def top_slots_by(window_rows: DataFrame, keys: Sequence[str], k: int = 3, slot_col: str = "slot") -> DataFrame:
    """For each key value, its ``k`` busiest slots (keys..., rank, slot, trx_count)."""
    counts = window_rows.groupBy(*keys).agg(_slot_count_array(F.col(slot_col)).alias("_c"))
    return _explode_top(counts.select(*keys, _top_slots(F.col("_c"), k).alias("_t")), keys)


# ---------------------------------------------------------------------------
# Reports that combine several metrics from one read.


def _weighted_total(frame: DataFrame, amount_col: str) -> Column:
    """Aggregate: exact total of ``amount * _w`` over (amount, count) pairs, in the amounts' own terms.

    Integral amounts accumulate in DECIMAL(38,0), so no intermediate product
    overflows, and come back as BIGINT; decimal amounts keep their scale;
    floating amounts stay DOUBLE.
    """
    kind = frame.schema[amount_col].dataType
    amt, w = F.col(amount_col), F.col("_w")
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(amt.cast("decimal(38,0)") * w).cast("long")
    if isinstance(kind, T.DecimalType):
        return F.sum(amt.cast(T.DecimalType(38, kind.scale)) * w).cast(T.DecimalType(38, kind.scale))
    return F.sum(amt * w)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row frames side by side (a broadcast of one row)."""
    key = F.lit(0).alias("_row")
    return left.select(key, "*").join(F.broadcast(right.select(key, "*")), "_row").drop("_row")


def recent_summary(
    df: DataFrame,
    as_of: dt.date | str,
    days: int,
    amount_col: str = "TRX_AMT",
    on_bad: str = "drop",
    date_col: str = "TRX_DAT",
) -> DataFrame:
    """All recent-window metrics in one row from a single read of the log.

    The window is reduced once to (amount, count) pairs; the totals and the
    exact median are both computed from those pairs, so the log is scanned
    once and the shuffle carries distinct amounts, not rows.
    """
    window_rows = recent_window(df, as_of, days, on_bad, date_col)
    return summary_of_pairs(window_rows.groupBy(amount_col).agg(F.count(F.lit(1)).alias("_w")), days, amount_col)


def summary_of_pairs(pairs: DataFrame, days: int, amount_col: str = "TRX_AMT") -> DataFrame:
    """The metrics of :func:`recent_summary` from (amount, count ``_w``) pairs of a window of ``days`` days."""
    pairs = ranged_pairs(pairs, amount_col)
    amt = F.col(amount_col)
    totals = pairs.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("trx_count"),
        F.coalesce(_weighted_total(pairs, amount_col), F.lit(0)).alias("amount_sum"),
        F.coalesce(F.sum(F.when(amt.isNotNull(), F.col("_w"))), F.lit(0)).alias("_n"),
    )
    med = exact_quantiles_from_counts(
        pairs.where(amt.isNotNull()), amount_col, "_w", [median_spec("amount_median")]
    )
    both = _one_row_join(totals, med.select("amount_median"))
    return both.select(
        "trx_count",
        "amount_sum",
        "amount_median",
        (F.col("amount_sum").cast("double") / F.lit(float(days))).alias("mean_daily_amount"),
        (F.col("trx_count").cast("double") / F.lit(float(days))).alias("mean_daily_count"),
        F.try_divide(F.col("amount_sum").cast("double"), F.col("_n").cast("double")).alias("mean_per_trade"),
    )


def window_sweep(
    df: DataFrame,
    as_of: dt.date | str,
    lengths: Sequence[int],
    amount_col: str = "TRX_AMT",
    on_bad: str = "drop",
    date_col: str = "TRX_DAT",
) -> DataFrame:
    """Recent-window metrics for several window lengths, one row per length, from one read.

    The widest window is reduced to one row per amount, which counts the
    amount in every window; only these reduced rows are unfolded.
    """
    lengths = sorted(set(int(d) for d in lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError("window lengths must be at least 1")
    as_of_d = _as_date(as_of)
    if on_bad == "drop" and isinstance(df.schema[date_col].dataType, T.StringType):
        # Integer date keys order like dates: no DATE value is built per row.
        widest = cutoff_date(as_of_d, lengths[-1])
        rows = df.where(F.col(date_col) >= F.lit(year_floor_text(widest.year))).select(
            date_key(date_col).alias("_day"), amount_col
        ).where(F.col("_day") > F.lit(date_to_key(widest)))
        bounds = [F.lit(date_to_key(cutoff_date(as_of_d, d))) for d in lengths]
    else:
        rows = recent_window(df, as_of_d, lengths[-1], on_bad, date_col).select(
            F.col("trx_date").alias("_day"), amount_col
        )
        bounds = [F.lit(cutoff_date(as_of_d, d)) for d in lengths]
    # One group per amount, with one conditional count per window length.
    within = F.array(*[F.struct(F.lit(d).alias("days"), F.count_if(F.col("_day") > c).alias("_w")) for d, c in zip(lengths, bounds)])
    per_amount = rows.groupBy(amount_col).agg(within.alias("_windows"))
    unfolded = per_amount.select(amount_col, F.inline("_windows")).where(F.col("_w") > 0)
    per_len = ranged_pairs(unfolded, amount_col, ["days"])
    amt = F.col(amount_col)
    totals = per_len.groupBy("days").agg(
        F.sum("_w").cast("long").alias("trx_count"), _weighted_total(per_len, amount_col).alias("amount_sum")
    )
    med = exact_quantiles_from_counts(
        per_len.where(amt.isNotNull()), amount_col, "_w", [median_spec("amount_median")], ["days"]
    ).drop("n")
    spark = df.sparkSession
    all_lengths = spark.createDataFrame([(d,) for d in lengths], "days int")
    out = all_lengths.join(F.broadcast(totals), "days", "left").join(F.broadcast(med), "days", "left")
    count = F.coalesce(F.col("trx_count"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("amount_sum"), F.lit(0))
    return out.select(
        "days",
        count.alias("trx_count"),
        total.alias("amount_sum"),
        "amount_median",
        (total.cast("double") / F.col("days").cast("double")).alias("mean_daily_amount"),
        (count.cast("double") / F.col("days").cast("double")).alias("mean_daily_count"),
    )


def client_recent_stats(
    window_rows: DataFrame, key: str = "CLT_COD", amount_col: str = "TRX_AMT"
) -> DataFrame:
    """Per key value: row count, total and exact median amount over the window rows."""
    pairs = ranged_pairs(window_rows.groupBy(key, amount_col).agg(F.count(F.lit(1)).alias("_w")), amount_col, [key])
    amt = F.col(amount_col)
    totals = pairs.groupBy(key).agg(
        F.sum("_w").cast("long").alias("trx_count"),
        F.coalesce(_weighted_total(pairs, amount_col), F.lit(0)).alias("amount_sum"),
    )
    med = exact_quantiles_from_counts(
        pairs.where(amt.isNotNull()), amount_col, "_w", [median_spec("amount_median")], [key]
    ).drop("n")
    return join_null_safe(totals, med, [key], "left")


def grouped_percentiles(
    pairs: DataFrame,
    group_col: str,
    amount_col: str,
    weight_col: str,
    fractions: Sequence[tuple[str, str]],
) -> DataFrame:
    """Linear percentiles per group from (group, amount, weight) rows; ``n`` is the value count."""
    specs = [QuantileSpec(name, Decimal(p), "linear") for name, p in fractions]
    return exact_quantiles_from_counts(pairs, amount_col, weight_col, specs, [group_col])


def bad_rows(df: DataFrame, date_col: str = "TRX_DAT", time_col: str = "TRX_TIM") -> DataFrame:
    """Rows whose date or time text cannot be read, flagged with ``bad_date`` and ``bad_time``."""
    flagged = df.select(
        "*",
        trx_date(date_col).isNull().alias("bad_date"),
        time_key(time_col).isNull().alias("bad_time"),
    )
    return flagged.where(F.col("bad_date") | F.col("bad_time"))


def event_seconds(df: DataFrame, date_col: str = "TRX_DAT", time_col: str = "TRX_TIM") -> Column:
    """Seconds since the epoch of a row's transaction date and time of day (NULL when either is unreadable)."""
    day = _date_of(df, date_col)
    _, key = _hour_and_key(df, time_col)
    seconds_of_day = (key / 10000).cast("int") * 3600 + ((key / 100).cast("int") % 100) * 60 + key % 100
    return F.unix_date(day).cast("long") * 86400 + seconds_of_day.cast("long")


def max_in_sliding_window(rows: DataFrame, key: str, seconds_col: str, width: int) -> DataFrame:
    """Per key, the largest number of rows within any ``width``-second span ``[t, t + width)``.

    Rows are first counted per key and second. Time is cut into slices of
    ``width`` seconds; a span ends in the slice after the one it starts in, so
    every count is also copied into the slice before its own. A window task
    thus holds at most ``2 * width`` counts of one key, however busy the key is.
    """
    t = F.col(seconds_col)
    per_second = rows.groupBy(key, t.alias("_t")).agg(F.count(F.lit(1)).alias("_w"))
    own = F.floor(F.col("_t") / F.lit(width)).cast("long")
    both = per_second.select(key, "_t", "_w", F.explode(F.array(own, own - 1)).alias("_s"), own.alias("_own"))
    span = Window.partitionBy(key, "_s").orderBy("_t").rangeBetween(0, width - 1)
    counted = both.withColumn("_n", F.sum("_w").over(span)).where(F.col("_s") == F.col("_own"))
    return counted.groupBy(key).agg(F.max("_n").alias("max_in_window"))
