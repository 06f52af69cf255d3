"""Profiles of a delivered or layered event table.

Each profile returns a small DataFrame built by aggregation; nothing collects
the event table to the driver.  Quantiles are Spark's exact, interpolated
``percentile`` (partial aggregation keeps a value -> count map per group).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import date_lit, ntz
from ledgerlens.operators.cohorts import product_cohorts
from ledgerlens.params import DEFAULTS, SALE, Params

SOURCE_COLUMNS = [
    "event_id", "event_type", "event_timestamp", "node_id", "device_id", "product_id", "units_sold",
    "units_rto", "units_transferred", "source_node", "destination_node", "stock_on_hand", "rto_reason",
    "processing_lag_hours", "session_id",
]


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def hourly_profile(typed: DataFrame) -> DataFrame:
    """Events and sales per hour of day of the delivered time, all 24 hours present."""
    counts = (
        typed.filter(F.col("event_timestamp").isNotNull())
        .groupBy(F.hour("event_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == SALE).alias("sales"))
    )
    hours = _spark(typed).range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("sales", F.lit(0)).alias("sales")
    )


def lag_profile(typed: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Counts of missing, unparseable, comma, extreme, smeared and late-window lags."""
    lag, raw = F.col("processing_lag_hours"), F.col("processing_lag_hours_raw")
    return typed.agg(
        F.count_if(raw.isNull()).alias("null_rows"),
        F.count_if(raw.isNotNull() & lag.isNull()).alias("unparseable_rows"),
        F.count_if(raw.contains(",")).alias("comma_rows"),
        F.count_if(lag > params.extreme_lag_hours).alias("extreme_rows"),
        F.count_if(lag == params.lag_smear_value).alias("smear_rows"),
        F.count_if((lag >= params.late_lag_low) & (lag <= params.late_lag_high)).alias("late_window_rows"),
    )


def histogram(df: DataFrame, col: str, bins: int = 80, cap: float | None = 200.0) -> DataFrame:
    """Equal-width histogram over non-NULL, non-NaN values, each capped at ``cap``.

    Bin ``b`` covers [lo + (b-1)w, lo + bw); the last bin also takes the maximum.
    All ``bins`` rows are returned, empty ones with count 0.
    """
    v = F.col(col)
    vals = df.filter(v.isNotNull() & ~F.isnan(v)).select(
        (F.least(v, F.lit(float(cap))) if cap is not None else v).cast("double").alias("v")
    )
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    guess = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))

    def lower(k):
        return F.col("lo") + (k - 1) * width

    def upper(k):
        return F.col("lo") + k * width

    placed = vals.crossJoin(stats).withColumn("bin", b)
    # Floating-point division can land one bin off; settle it against the bin edges.
    placed = placed.withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("bin"))
        .when((F.col("v") < lower(F.col("bin"))) & (F.col("bin") > 1), F.col("bin") - 1)
        .when((F.col("v") >= upper(F.col("bin"))) & (F.col("bin") < bins), F.col("bin") + 1)
        .otherwise(F.col("bin")),
    )
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = _spark(df).range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(stats)
    return grid.join(counts, "bin", "left").select(
        "bin",
        lower(F.col("bin")).alias("lower"),
        upper(F.col("bin")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def describe_numeric(typed: DataFrame, event_type: str = "inbound_transfer", col: str = "units_transferred") -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles."""
    v = F.col(col).cast("double")
    vals = typed.filter((F.col("event_type") == event_type) & F.col(col).isNotNull()).select(v.alias("v"))
    q = F.percentile("v", [0.25, 0.5, 0.75])
    out = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        q.alias("_q"),
        F.max("v").alias("max"),
    )
    return out.select("n", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def sales_outlier_profile(typed: DataFrame, k: float = 3.0) -> DataFrame:
    """High percentiles of sale quantities, mean + k deviations and the count above it."""
    vals = typed.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull()).select(
        F.col("units_sold").cast("double").alias("v")
    )
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.99, 0.999]).alias("_p"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
    ).withColumn("threshold", F.col("mean") + F.lit(k) * F.col("std"))
    above = vals.crossJoin(stats.select("threshold")).agg(F.count_if(F.col("v") > F.col("threshold")).alias("rows_above"))
    return stats.crossJoin(above).select(
        "n", F.col("_p")[0].alias("p99"), F.col("_p")[1].alias("p999"), "mean", "std", "threshold", "rows_above"
    )


def cohort_median_ratio(typed: DataFrame, products: DataFrame, suppliers: DataFrame, cohort: str = "sftp_xml") -> DataFrame:
    """Median sale inside and outside a product cohort, and their ratio."""
    members = product_cohorts(products, suppliers).filter(F.col(cohort)).select("product_id").distinct()
    members = members.withColumn("_in", F.lit(True))
    sales = typed.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull())
    s = sales.join(members, "product_id", "left").select(F.coalesce("_in", F.lit(False)).alias("_in"), "units_sold")
    out = s.agg(
        F.count_if("_in").alias("inside_rows"),
        F.count_if(~F.col("_in")).alias("outside_rows"),
        F.median(F.when(F.col("_in"), F.col("units_sold"))).alias("inside_median"),
        F.median(F.when(~F.col("_in"), F.col("units_sold"))).alias("outside_median"),
    )
    return out.select(
        F.lit(cohort).alias("cohort"), "inside_rows", "outside_rows", "inside_median", "outside_median",
        F.try_divide("inside_median", F.nullif(F.col("outside_median"), F.lit(0.0))).alias("ratio"),
    )


def _id_table(spark: SparkSession, ids: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "product_id string, _pos int")


def sku_lifespan(typed: DataFrame, ids: list[str]) -> DataFrame:
    """Event count and first and last date of each listed product id."""
    agg = typed.filter(F.col("product_id").isin(ids)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.to_date(F.min("event_timestamp")).alias("first_date"),
        F.to_date(F.max("event_timestamp")).alias("last_date"),
    )
    return _id_table(_spark(typed), ids).join(agg, "product_id", "left").select(
        "product_id", F.coalesce("event_count", F.lit(0)).alias("event_count"), "first_date", "last_date"
    )


def week_start(ts) -> F.Column:
    """Monday of the week of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "week")


def weekly_sku_pivot(typed: DataFrame, ids: list[str]) -> DataFrame:
    """Events per Monday-to-Sunday week, one zero-filled column per listed id."""
    rows = typed.filter(F.col("event_timestamp").isNotNull() & F.col("product_id").isin(ids))
    p = rows.groupBy(week_start(F.col("event_timestamp")).alias("week_start")).pivot("product_id", ids).count()
    return p.fillna(0, subset=ids).select("week_start", *[F.col(i).cast("bigint").alias(i) for i in ids])


def spike_dates(calendar: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Single dates of national rules inside the window, once each."""
    return (
        calendar.filter(
            (F.col("scope") == "national")
            & F.col("date").between(date_lit(params.start), date_lit(params.end))
        )
        .select(F.col("date").alias("spike_date"))
        .distinct()
    )


def spike_day_comparison(typed: DataFrame, calendar: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Sales on each spike date beside the average sale day of its month."""
    daily = (
        typed.filter((F.col("event_type") == SALE) & F.col("event_timestamp").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("d"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    monthly = daily.groupBy(F.trunc("d", "month").alias("m")).agg(F.avg("sales").alias("month_avg"))
    s = spike_dates(calendar, params)
    out = (
        s.join(daily, s["spike_date"] == daily["d"], "left")
        .join(monthly, F.trunc(s["spike_date"], "month") == monthly["m"], "left")
        .select("spike_date", F.coalesce("sales", F.lit(0)).alias("spike_sales"), "month_avg")
    )
    ratio = F.try_divide(F.col("spike_sales").cast("double"), F.col("month_avg"))
    return out.withColumn("ratio", ratio).withColumn("masked", F.coalesce(F.col("ratio") < params.masked_ratio, F.lit(False)))


def approx_sale_medians(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median sale per (node, product) from a quantile sketch."""
    s = bronze.filter((F.col("event_type") == SALE) & F.col("units_sold").isNotNull())
    return s.groupBy("node_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("units_sold", 0.5, max(accuracy, 100)).cast("bigint").alias("approx_median"),
    )


def dataset_checks(typed: DataFrame, baseline: int | None = None, params: Params = DEFAULTS, ghost_buffer: int = 0) -> DataFrame:
    """One row of health counts over a delivered event table."""
    c = F.col
    stats = typed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("event_timestamp").alias("earliest_timestamp"),
        F.max("event_timestamp").alias("latest_timestamp"),
        F.count_distinct("node_id").alias("distinct_nodes"),
        F.count_if(c("stock_on_hand").isNull()).alias("null_stock"),
        F.count_if(c("stock_on_hand") < 0).alias("negative_stock"),
        F.count_if((c("event_type") == "rto_return") & c("rto_reason").isNull()).alias("missing_reasons"),
        F.count_if((c("event_type") == SALE) & (c("units_sold") > c("stock_on_hand") + ghost_buffer)).alias("ghost_rows"),
        F.count_if(c("units_sold_raw").isNotNull() & ~c("units_sold_raw").rlike(r"^[0-9]+\z")).alias("poisoned_rows"),
        F.count_if(c("event_timestamp") > ntz(params.end)).alias("future_rows"),
        F.count_if(c("processing_lag_hours") > params.extreme_lag_hours).alias("extreme_lag_rows"),
        F.count_if(c("product_id") == "PROD_001_OLD_SKU").alias("old_sku_rows"),
    )
    # Distinct rows over the 15 delivered columns (the raw texts stand for the typed quantity and lag).
    delivered = [x for x in SOURCE_COLUMNS if x not in ("units_sold", "processing_lag_hours")] + [
        "units_sold_raw", "processing_lag_hours_raw"
    ]
    # Rows can only be equal if their hashes are. So tasks gather hashes, and whole rows only where a hash comes twice.
    rows = typed.select(F.xxhash64(*delivered).alias("_hash"), *delivered)
    twice = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).select("_hash")
    copies = rows.join(twice, "_hash", "left_semi").groupBy(*delivered).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
    out = stats.crossJoin(copies.agg(F.coalesce(F.sum("_surplus"), F.lit(0)).alias("surplus_duplicates")))
    delta = (c("total_rows") - F.lit(baseline)) if baseline is not None else F.lit(None).cast("bigint")
    return out.select(
        "total_rows", "earliest_timestamp", "latest_timestamp", "distinct_nodes", delta.alias("row_delta"),
        "null_stock", "negative_stock", "missing_reasons", "ghost_rows", "poisoned_rows", "future_rows",
        "extreme_lag_rows", "old_sku_rows", "surplus_duplicates",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage of every column that has a NULL, largest first."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("_total", cols, "column_name", "null_count")
    return (
        long.filter(F.col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            F.round(F.lit(100.0) * F.col("null_count") / F.col("_total"), 2).alias("null_pct"),
        )
        .orderBy(F.col("null_count").desc(), "column_name")
    )


def value_frequencies(df: DataFrame, col: str = "event_type") -> DataFrame:
    """Frequency and share of each distinct value of one column, largest first."""
    freq = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (
        freq.crossJoin(total)
        .select("value", "frequency", (F.col("frequency") / F.col("_total")).alias("share"))
        .orderBy(F.col("frequency").desc(), "value")
    )


def cast_failure_profile(raw: DataFrame, columns: tuple[str, ...] = ("units_sold", "processing_lag_hours"), samples: int = 10) -> DataFrame:
    """Per text column: rows that do not read as a number, distinct failing texts
    and the first few of them in code-point order."""
    parts = [
        raw.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text")).filter(
            F.col("text").isNotNull() & F.col("text").try_cast("double").isNull()
        )
        for c in columns
    ]
    fails = parts[0]
    for p in parts[1:]:
        fails = fails.unionByName(p)
    per_text = fails.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    firsts = per_text.withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy("text"))).filter(
        F.col("_r") <= samples
    )
    summary = per_text.groupBy("column_name").agg(F.sum("n").alias("failure_count"), F.count(F.lit(1)).alias("distinct_failures"))
    sampled = firsts.groupBy("column_name").agg(F.array_sort(F.collect_list("text")).alias("samples"))
    names = _spark(raw).createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(summary, "column_name", "left").join(sampled, "column_name", "left").select(
        "column_name",
        F.coalesce("failure_count", F.lit(0)).cast("bigint").alias("failure_count"),
        F.coalesce("distinct_failures", F.lit(0)).cast("bigint").alias("distinct_failures"),
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
    )


def time_bounds_profile(typed: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Rows before and after the window, NULL times and the extreme times."""
    ts = F.col("event_timestamp")
    return typed.agg(
        F.count_if(ts < ntz(params.start)).alias("rows_before_start"),
        F.count_if(ts > ntz(params.end)).alias("rows_after_end"),
        F.count_if(ts.isNull()).alias("null_times"),
        F.min(ts).alias("earliest"),
        F.max(ts).alias("latest"),
    )


def node_flag_summary(nodes: DataFrame) -> DataFrame:
    """Per node type: rows, flagged, corrupt cities and orphaned parents."""
    return (
        nodes.groupBy("node_type")
        .agg(
            F.count(F.lit(1)).alias("node_count"),
            F.count_if("any_flag").alias("flagged"),
            F.count_if("flag_city_corrupt").alias("city_corrupt"),
            F.count_if("flag_orphaned_node").alias("orphaned"),
        )
        .orderBy("node_type")
    )


def city_repair_detail(nodes: DataFrame) -> DataFrame:
    """Corrupt delivered cities beside the trusted city."""
    return nodes.filter("flag_city_corrupt").select(
        "node_id", F.col("city").alias("city_chaotic"), F.col("city_clean").alias("city_from_dim_node"), "node_type", "tier"
    )


def correction_summary(silver: DataFrame) -> DataFrame:
    """Rows per timestamp correction label."""
    return silver.groupBy("ts_correction_applied").agg(F.count(F.lit(1)).alias("row_count"))


def quarantine_summary(silver: DataFrame) -> DataFrame:
    """Rows and corrected time span per quarantine state."""
    return silver.groupBy("ts_quarantined").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("event_timestamp").alias("min_ts"), F.max("event_timestamp").alias("max_ts")
    )


def flagged_detail(df: DataFrame, flag: str, cols: list[str], n: int | None = None, order: list[str] | None = None) -> DataFrame:
    """The rows where ``flag`` is true, with the given columns; with ``n``, only
    the first ``n`` in ``order`` (a top-k that Spark plans as a bounded
    per-partition sort, never a full sort)."""
    rows = df.filter(F.coalesce(F.col(flag), F.lit(False))).select(*cols)
    if n is None:
        return rows
    return rows.orderBy(*(order or cols)).limit(n)
