"""Daily sales outlet metrics. Duplicate reports are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.dates import current_timestamp_iso
from tallyworks.operators import alerts, anomalies, series
from tallyworks.operators.ranking import top_key_per_metric
from tallyworks.session import run_concurrently
from tallyworks.sources.files import write_csv, write_parquet
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

OUTLET_SERIES = series.SeriesSpec("date", by=("outlet_id",))
REPORT_KEY = ("outlet_id", "date")
LOOKBACK_REPORTS = 30


def _load_reports(spark: SparkSession, data_dir: str, *figures: str) -> DataFrame:
    """Load deduplicated daily reports with the given metric columns.

    Partitioning by outlet lets downstream aggregations and windows avoid further shuffles.
    """
    reports = load_table(spark, data_dir, "daily_reports").select(*REPORT_KEY, *figures)
    return reports.repartition("outlet_id").distinct()


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-report moving averages and cumulative revenue per outlet and report."""
    metrics_in_cents = {
        "revenue_ma7": series.rolling_mean("cents", OUTLET_SERIES, 7),
        "revenue_ma30": series.rolling_mean("cents", OUTLET_SERIES, 30),
        "revenue_ma7_full": series.rolling_mean(
            "cents", OUTLET_SERIES, 7, min_values=7
        ),
        "cumulative_revenue": series.cumulative_sum("cents", OUTLET_SERIES),
    }
    return (
        _load_reports(spark, data_dir, "daily_revenue")
        .withColumn("cents", money.cents("daily_revenue"))
        .withColumns(
            {
                name: money.cents_to_dollars(expr)
                for name, expr in metrics_in_cents.items()
            }
        )
        .drop("cents")
    )


def _aggregate_by_period(reports: DataFrame) -> DataFrame:
    weekly, monthly = (
        series.resample(reports, "daily_revenue", OUTLET_SERIES, grain).withColumn(
            "grain", F.lit(grain)
        )
        for grain in ("week", "month")
    )
    return weekly.union(monthly).selectExpr(
        "outlet_id",
        "grain",
        "period_end",
        "total AS revenue",
        "count AS days",
        "mean AS avg_revenue",
        "change_pct",
    )


def resample_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample outlet revenue by week and month, with percent change. Includes empty periods."""
    return _aggregate_by_period(_load_reports(spark, data_dir, "daily_revenue"))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps per outlet, interpolating revenue and forward-filling transaction counts."""
    reports = _load_reports(spark, data_dir, "daily_revenue", "transaction_count")
    return series.fill_calendar_gaps(
        reports, OUTLET_SERIES, interpolated=("daily_revenue",)
    )


def _get_top_revenue_periods(periods: DataFrame) -> DataFrame:
    top_periods = top_key_per_metric(
        periods, "period_end", ["revenue"], by=["outlet_id", "grain"]
    )
    return top_periods.selectExpr(
        "outlet_id", "grain", "period_end", "value AS revenue"
    )


def best_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's highest-revenue week and month, breaking ties by earliest period."""
    return _get_top_revenue_periods(resample_periods(spark, data_dir))


def trend_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each outlet's 30-report moving average trend, volatility and total revenue.

    Writes ``trends``, ``period_changes`` by week and month, and ``best_periods``.
    """
    folder = resolve_output_folder(spark, "trend_report", output_dir)
    reports = _load_reports(spark, data_dir, "daily_revenue").persist()

    def write_trends() -> DataFrame:
        trends = series.summarize_trend(
            reports, "daily_revenue", OUTLET_SERIES
        ).withColumnsRenamed(
            {
                "first_average": "first_ma30",
                "last_average": "last_ma30",
                "total": "total_revenue",
            }
        )
        return write_parquet(trends, f"{folder}/trends")

    def write_periods() -> None:
        periods = write_parquet(
            _aggregate_by_period(reports), f"{folder}/period_changes"
        )
        write_parquet(_get_top_revenue_periods(periods), f"{folder}/best_periods")

    try:
        return run_concurrently(spark, write_trends, write_periods)[0]
    finally:
        reports.unpersist()


def band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reported metric outside its allowed range."""
    # Deduplicate the alerts rather than the reports, since there are far fewer of them.
    return alerts.band_alerts(
        load_table(spark, data_dir, "daily_reports"), REPORT_KEY
    ).distinct()


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with an anomalous transaction count relative to the outlet's full history."""
    reports = _load_reports(spark, data_dir, "transaction_count")
    scored = anomalies.series_anomalies(reports, "transaction_count", OUTLET_SERIES)
    return scored.filter("is_anomaly").drop("is_anomaly")


def anomaly_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log daily revenue anomalies in each outlet's last 30 reports.

    Overwrites two CSVs: ``anomalies`` and ``latest_alerts``. The latter holds the out-of-range
    alerts for each outlet's latest report.
    """
    folder = resolve_output_folder(spark, "anomaly_log", output_dir)
    reports = _load_reports(spark, data_dir, *alerts.DAILY_BANDS)
    recent_reports = materialize(
        series.get_latest_rows(reports, OUTLET_SERIES, LOOKBACK_REPORTS)
    )

    def write_anomalies() -> DataFrame:
        revenue_anomalies = anomalies.anomaly_log(
            recent_reports, "daily_revenue", OUTLET_SERIES, LOOKBACK_REPORTS
        )
        log_entries = materialize(revenue_anomalies)
        output_exprs = {
            name: F.bround(name, 2)
            for name in ("expected_low", "expected_high", "z_score")
        }
        output_exprs["logged_at"] = current_timestamp_iso()
        write_csv(log_entries.withColumns(output_exprs), f"{folder}/anomalies")
        return log_entries

    def write_alerts() -> None:
        latest_reports = series.get_latest_rows(recent_reports, OUTLET_SERIES, 1)
        write_csv(
            alerts.band_alerts(latest_reports, REPORT_KEY), f"{folder}/latest_alerts"
        )

    return run_concurrently(spark, write_anomalies, write_alerts)[0]
