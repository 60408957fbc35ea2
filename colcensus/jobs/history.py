"""Jobs that monitor column profiles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colcensus.jobs.estate import (
    JobOutput,
    read_all_columns,
    before_cutoff,
    read_table,
    read_selected_columns,
)
from colcensus.operators import anomalies, drift
from colcensus.plans import monitoring
from colcensus.plans.running_profile import RunningProfile


def profile_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly payments profiles, then refresh the latest month to pick up late-arriving rows."""
    payments_df = read_table(spark, data_dir, "payments")
    target = JobOutput(spark, output).table("monthly_profile")
    monthly_df = monitoring.refresh_monthly_profile(
        "payments", payments_df, "paid_at", target
    )
    if latest_month := monthly_df.agg(F.max("month_start")).first()[0]:
        monthly_df = monitoring.refresh_monthly_profile(
            "payments", payments_df, "paid_at", target, month=latest_month
        )
    return monthly_df.drop("table_name")


def merge_batch_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest payments in batches by arrival year and return the exact cumulative profile after each batch."""
    job_output = JobOutput(spark, output)
    running_profile = RunningProfile(spark, job_output.path("summary"))
    payments_df = read_table(spark, data_dir, "payments")
    history_df = monitoring.record_yearly_batches(
        "payments",
        payments_df,
        "last_update",
        running_profile,
        job_output.table("history"),
    )
    return history_df.selectExpr(
        "int(batch) AS batch_year", "* EXCEPT (batch, table_name)"
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each payments column's completeness, values and distribution across the cutoff."""
    return drift.value_drift(
        read_all_columns(spark, data_dir, "payments"), before_cutoff("paid_at")
    ).drop("table_name")


def pattern_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment method and voucher patterns that appeared, disappeared or changed frequency at the cutoff."""
    columns = read_selected_columns(
        spark, data_dir, payments=["pay_method", "voucher_code"]
    )
    return drift.compute_pattern_drift(columns, before_cutoff("paid_at")).drop(
        "table_name"
    )


def detect_profile_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily row counts, fill rates and means for payments and rentals, and flag anomalous days."""
    payments_df = read_table(spark, data_dir, "payments")
    rentals_df = read_table(spark, data_dir, "rentals")
    history_store = JobOutput(spark, output).table("daily_history")
    history_store.replace(
        anomalies.compute_daily_metrics(
            "payments", payments_df, "paid_at", measures=["amount", "tax", "points"]
        ).unionByName(
            anomalies.compute_daily_metrics("rentals", rentals_df, "rented_at")
        )
    )
    return anomalies.flag_anomalies(history_store.read())


def detect_feed_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect and classify kiosk feed incidents by day: missing or duplicate rows, empty columns and wrong units."""
    sales_df = read_table(spark, data_dir, "kiosk_sales")
    history_store = JobOutput(spark, output).table("daily_history")
    daily_df = anomalies.compute_daily_metrics(
        "kiosk_sales", sales_df, "sold_at", measures=["amount", "discs"]
    )
    history_store.replace(
        daily_df.unionByName(
            anomalies.compute_daily_uniqueness(
                "kiosk_sales", sales_df, "sold_at", "sale_id"
            )
        )
    )
    return anomalies.diagnose_days(
        anomalies.flag_anomalies(history_store.read(), min_days=3)
    )
