"""Capacity and activity analytics over the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import normalize_name
from tallyline.session import new_run_dir
from tallyline.sources.tables import read_table
from tallyline.sources.topics import unique_records

HALF_LIVES = (2.0, 7.0, 14.0, 60.0)  # days
DAYS_BACK = 14


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change records per topic and UTC hour of record time."""
    cols = ["topic", "partition", "offset", "ts"]
    recs = unique_records(read_table(spark, tables_dir, "invoice_events").select(*cols)) \
        .unionByName(unique_records(read_table(spark, tables_dir, "item_events").select(*cols)))
    return recs.groupBy("topic", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("records"))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hourly_volume`` with a zero for each hour without records between a topic's first and last.

    It is written once and read back, as a forecast reads it several times.
    """
    volume = hourly_volume(spark, tables_dir)
    hours = volume.groupBy("topic").agg(F.min("hour").alias("first"), F.max("hour").alias("last")) \
        .select("topic", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    path = new_run_dir(spark, "hourly-series")
    hours.join(volume, ["topic", "hour"], "left").fillna(0, ["records"]).write.parquet(path)
    return spark.read.parquet(path)


def day_forecasts(series: DataFrame, half_lives: tuple[float, ...], days_back: int) -> DataFrame:
    """Forecast each topic's last ``days_back`` days and the one after them, each from the days before it.

    An hour's forecast is the weighted mean of the same hour on earlier days, where a day's
    weight halves every ``half_life`` days; ``spread`` is their weighted standard deviation.
    Returns ``topic, day, hour, half_life, forecast, spread`` for each half-life.
    """
    day = lambda n: F.make_dt_interval(F.lit(n))
    last = series.groupBy("topic").agg(F.date_trunc("day", F.max("hour")).alias("last"))
    own, x = F.date_trunc("day", "hour"), F.col("records")
    past = series.join(last, "topic").withColumn("day", F.explode(F.sequence(
        F.greatest(own + day(1), F.col("last") - day(days_back - 1)), F.col("last") + day(1), F.expr("INTERVAL 1 DAY"))))
    weights = [F.pow(F.lit(0.5), (F.datediff("day", "hour") - 1) / F.lit(h)) for h in half_lives]
    means = [F.struct(F.lit(h).alias("half_life"), (F.sum(w * x) / F.sum(w)).alias("forecast"),
                      (F.sum(w * x * x) / F.sum(w)).alias("square")) for h, w in zip(half_lives, weights)]
    return past.groupBy("topic", "day", F.hour("hour").alias("hour_of_day")).agg(F.array(*means).alias("models")) \
        .select("topic", "day", (F.col("day") + F.make_dt_interval(F.lit(0), F.col("hour_of_day"))).alias("hour"), F.inline("models")) \
        .withColumn("spread", F.sqrt(F.greatest(F.col("square") - F.col("forecast") ** 2, F.lit(0.0)))).drop("square")


def forecast_errors(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per topic and half-life over the recorded hours, beside that of repeating yesterday."""
    yesterday = series.select("topic", (F.col("hour") + F.expr("INTERVAL 1 DAY")).alias("hour"), F.col("records").alias("before"))
    return forecasts.join(series, ["topic", "hour"]).join(yesterday, ["topic", "hour"]).groupBy("topic", "half_life").agg(
        F.avg(F.abs(F.col("forecast") - F.col("records"))).alias("error"),
        F.avg(F.abs(F.col("before") - F.col("records"))).alias("error_of_yesterday"))


def event_volume_forecast(spark: SparkSession, tables_dir: str, half_lives: tuple[float, ...] = HALF_LIVES,
                          days_back: int = DAYS_BACK) -> DataFrame:
    """Forecast the next day's hourly record volume per topic.

    Every half-life is tried on the last ``days_back`` recorded days, and each topic uses the
    one with the least error there (the longest if its log is too short to tell).  The
    forecast covers the 24 hours after the last recorded day, with a band of two standard deviations.
    """
    series = hourly_series(spark, tables_dir)
    forecasts = day_forecasts(series, half_lives, days_back)
    best = forecast_errors(series, forecasts).groupBy("topic").agg(F.min_by("half_life", F.struct("error", "half_life")).alias("best"))
    coming = forecasts.join(series.groupBy("topic").agg(F.max("hour").alias("last")), "topic").where("day > last").join(best, "topic", "left")
    return coming.where(F.col("half_life") == F.coalesce("best", F.lit(max(half_lives)))).select(
        "topic", "hour", F.round("forecast", 3).alias("forecast"),
        F.round(F.greatest(F.col("forecast") - 2 * F.col("spread"), F.lit(0.0)), 3).alias("lower"),
        F.round(F.col("forecast") + 2 * F.col("spread"), 3).alias("upper"))


def invoice_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice key: published versions, invoice records, item records, distinct items,
    the busiest hour's invoice records, and the active span in hours."""
    inv = unique_records(read_table(spark, tables_dir, "invoice_events")).where(F.col("key").isNotNull())
    items = unique_records(read_table(spark, tables_dir, "item_events")).where(F.col("key").isNotNull())
    per_hour = inv.groupBy("key", F.date_trunc("hour", "ts").alias("h")).agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("key").agg(F.max("n").alias("peak_hour_records"))
    a = inv.groupBy("key").agg(
        F.count(F.lit(1)).alias("invoice_records"),
        F.count_distinct("value.last_updated_at").alias("versions"),
        ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / 3600.0).alias("span_hours"))
    b = items.groupBy("key").agg(F.count(F.lit(1)).alias("item_records"),
                                 F.count_distinct("value.id").alias("distinct_items"))
    return a.join(per_hour, "key").join(b, "key", "full_outer").fillna(0)


# Smallest spread used for a robust z-score, on the log scale: a third of a doubling, so
# that a feature constant across most invoices does not flag every small deviation.
MIN_SCALE = 0.2310490601866484

FEATURES = ["versions", "item_records", "distinct_items", "peak_hour_records"]


def anomalous_invoice_activity(spark: SparkSession, tables_dir: str, threshold: float = 6.0) -> DataFrame:
    """Invoices whose change activity is far from the norm of all invoices.

    Each feature is scored by a robust z-score on a log scale, ``(x - median) / (1.4826 *
    MAD)`` (spread at least ``MIN_SCALE``), with the median and MAD from quantile sketches
    over all invoices; an invoice is flagged when a feature scores above ``threshold``.  The reasons name those features.
    """
    act = invoice_activity(spark, tables_dir)
    logged = act.select("key", *[F.log1p(F.col(f).cast("double")).alias(f"l_{f}") for f in FEATURES])
    med = logged.agg(*[F.percentile_approx(f"l_{f}", 0.5, 10_000).alias(f"m_{f}") for f in FEATURES]) \
        .withColumn("_g", F.lit(1))
    ex = logged.withColumn("_g", F.lit(1)).join(F.broadcast(med), "_g")
    dev = ex.select(*[F.abs(F.col(f"l_{f}") - F.col(f"m_{f}")).alias(f"d_{f}") for f in FEATURES])
    mad = dev.agg(*[F.percentile_approx(f"d_{f}", 0.5, 10_000).alias(f"s_{f}") for f in FEATURES]) \
        .withColumn("_g", F.lit(1))
    scored = ex.join(F.broadcast(mad), "_g")
    z = {f: (F.col(f"l_{f}") - F.col(f"m_{f}")) / F.greatest(F.lit(1.4826) * F.col(f"s_{f}"), F.lit(MIN_SCALE))
         for f in FEATURES}
    reasons = F.filter(F.array(*[F.when(z[f] > threshold, F.lit(f)) for f in FEATURES]), lambda r: r.isNotNull())
    out = scored.select("key", F.greatest(*z.values()).alias("score"), reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0).join(act, "key").select(
        "key", "versions", "invoice_records", "item_records", "distinct_items", "peak_hour_records",
        F.round("score", 3).alias("score"), "reasons")


def item_pair_affinity(spark: SparkSession, tables_dir: str, least_percent: int = 1) -> DataFrame:
    """Pairs of item names that at least ``least_percent`` of all invoices contain together,
    with their lift: how much more often than chance.

    Only names that reach the share alone are paired.  They are few at any size: at most
    ``100 / least_percent`` times the mean number of names in an invoice.
    """
    items = read_table(spark, tables_dir, "invoice_item").select("invoice_id", "name")
    normal = items.select("name").distinct().withColumn("normal", normalize_name("name"))
    names = items.join(normal, "name").select("invoice_id", "normal").distinct()
    total = items.agg(F.count_distinct("invoice_id")).first()[0]
    often = names.groupBy("normal").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * 100 >= total * least_percent)
    common = names.join(often, "normal")
    a = common.select("invoice_id", F.col("normal").alias("name_a"), F.col("n").alias("n_a"))
    b = common.select("invoice_id", F.col("normal").alias("name_b"), F.col("n").alias("n_b"))
    return a.join(b, "invoice_id").where("name_a < name_b").groupBy("name_a", "name_b", "n_a", "n_b") \
        .agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") * 100 >= total * least_percent) \
        .select("name_a", "name_b", "invoices",
                (F.col("invoices") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


# ------------------------------------------------------ result statements (DuckDB SQL)

HOURLY_VOLUME_SQL = """
WITH u AS (
  SELECT DISTINCT topic, "partition", "offset", ts FROM invoice_events
  UNION ALL SELECT DISTINCT topic, "partition", "offset", ts FROM item_events
)
SELECT topic, date_trunc('hour', ts) AS hour, count(*) AS records FROM u GROUP BY ALL
"""
