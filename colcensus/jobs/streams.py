"""Jobs that backfill a streaming monitor from a table and return the monitor's output table.

Each job stops and restarts its monitor between input batches. When rerun with the same ``output``
directory, a job resumes from its checkpoint and also ingests new files in ``<output>/feed/inbox``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from colcensus.jobs.estate import JobOutput, before_cutoff, read_table
from colcensus.operators.columns import ColumnSet
from colcensus.plans.profile_run import read_profile
from colcensus.streaming import monitors
from colcensus.streaming.feeds import backfill


def stream_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the full stored profile of rentals up to date as rows stream in."""
    job_output = JobOutput(spark, output)
    target = job_output.table("profile")

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return monitors.stream_profile(stream, "rental", "rentals", target, checkpoint)

    backfill(
        read_table(spark, data_dir, "rentals"), job_output.path("feed"), start_query
    )
    return read_profile(target)


def stream_column_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts, lengths and inferred types for the till feed, using bounded state."""
    job_output = JobOutput(spark, output)
    target = job_output.table("column_stats")

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return monitors.stream_column_stats(
            ColumnSet.of({"till_imports": stream}).strings(), target, checkpoint
        )

    backfill(
        read_table(spark, data_dir, "till_imports"),
        job_output.path("feed"),
        start_query,
    )
    return target.read().drop("table_name")


def stream_daily_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the daily completeness of payments, updating earlier days with late-arriving rows."""
    job_output = JobOutput(spark, output)
    target = job_output.table("daily_fill")

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        columns = ColumnSet.of({"payments": stream})
        return monitors.stream_daily_fill(
            columns, "paid_at", "last_update", target, checkpoint
        )

    backfill(
        read_table(spark, data_dir, "payments"), job_output.path("feed"), start_query
    )
    return target.read().drop("table_name").withColumnRenamed("day", "paid_day")


def stream_new_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on each new payment whose pay method or voucher pattern is not in the historical baseline."""
    job_output = JobOutput(spark, output)
    payments = read_table(spark, data_dir, "payments")
    is_historical = before_cutoff("last_update")
    monitored_columns = {"payments": ["pay_method", "voucher_code"]}
    baseline = job_output.table("baseline_patterns")
    alerts = job_output.table("alerts")
    baseline.replace(
        monitors.build_pattern_baseline(
            ColumnSet.of({"payments": payments.where(is_historical)}, monitored_columns)
        )
    )

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        columns = ColumnSet.of({"payments": stream}, monitored_columns)
        id_columns = ["payment_id", "last_update"]
        return monitors.stream_new_patterns(
            columns, baseline.read(), id_columns, alerts, checkpoint
        )

    backfill(payments.where(~is_historical), job_output.path("feed"), start_query)
    return alerts.read()


def stream_check_unique(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Continuously check payment IDs for uniqueness, detecting even duplicates that arrive weeks later."""
    job_output = JobOutput(spark, output)
    target = job_output.table("repeated_payments")

    def start_query(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return monitors.stream_check_unique(
            stream, "payment_id", "last_update", "amount", target, checkpoint
        )

    backfill(
        read_table(spark, data_dir, "payments"), job_output.path("feed"), start_query
    )
    return target.read().withColumnRenamed("values_differ", "amounts_differ")
