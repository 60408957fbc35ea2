"""Daily profile metrics and anomaly detection against their history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from colcensus.functions import column_named, named
from colcensus.operators.columns import ColumnSet
from colcensus.workspace import materialize

WHOLE_TABLE = "*"

_HISTORY_COLUMNS = [
    "table_name",
    "field",
    "metric",
    "day",
    "value",
    "sample_size",
    "sample_std_dev",
]
# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_STD_DEVS = 1.349
_INCIDENT_CONDITIONS = {
    "loaded_twice": "metric = 'unique_rate' AND score < 0",
    "missing_rows": "metric = 'volume' AND score < 0",
    "extra_rows": "metric = 'volume'",
    "blank_column": "metric = 'fill_rate' AND score < 0",
    "wrong_unit": "metric = 'mean' AND (abs(value) > 8 * abs(expected) OR 8 * abs(value) < abs(expected))",
    "shifted": "true",
}


def compute_daily_metrics(
    table_name: str, df: DataFrame, event_time: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics for each day of ``event_time`` in a single scan.

    The metrics are the table's ``volume``, each column's ``fill_rate`` and the ``mean`` of each column
    in ``measures``. Missing days within the observed date range have a volume of 0.
    """
    if missing_columns := set(measures) - set(df.columns):
        raise LookupError(f"no such columns: {sorted(missing_columns)}")
    columns = ColumnSet.of({table_name: df})
    is_measure = columns.where(lambda column: column.name in measures).includes_row
    agg_exprs = named(
        rows="count(1)",
        filled="count_if(filled)",
        numbers="count(num)",
        mean="avg(num)",
        sd="stddev(num)",
    )
    aggregated_df = (
        columns.cells(day=column_named(event_time).cast("date"))
        .where("day IS NOT NULL")
        .withColumns(
            {"filled": columns.filled, "num": when(is_measure, columns.number)}
        )
        .groupBy("column_id", "day")
        .agg(*agg_exprs)
    )
    daily_df = materialize(columns.label(aggregated_df))

    fill_rates_df = daily_df.selectExpr(
        "table_name",
        "field",
        "'fill_rate'",
        "day",
        "filled / rows",
        "rows",
        "double(NULL)",
    )
    means_df = daily_df.where("numbers > 0").selectExpr(
        "table_name", "field", "'mean'", "day", "mean", "numbers", "sd"
    )
    volumes_df = _fill_missing_days(daily_df.where("column_id = 0")).selectExpr(
        "table_name",
        f"'{WHOLE_TABLE}'",
        "'volume'",
        "day",
        "double(rows)",
        "rows",
        "double(NULL)",
    )
    return volumes_df.union(fill_rates_df).union(means_df).toDF(*_HISTORY_COLUMNS)


def compute_daily_uniqueness(
    table_name: str, df: DataFrame, event_time: str, key: str
) -> DataFrame:
    """Compute the daily ``unique_rate`` (distinct keys / rows with a non-null key) in the history schema."""
    keys_df = (
        df.select(column_named(event_time).cast("date"), column_named(key))
        .toDF("day", "id")
        .dropna()
    )
    daily_df = keys_df.groupBy("day").agg(
        *named(value="count(DISTINCT id) / count(1)", sample_size="count(1)")
    )
    labels = {
        "table_name": lit(table_name),
        "field": lit(key),
        "metric": lit("unique_rate"),
    }
    return (
        daily_df.withColumns(labels)
        .withColumn("sample_std_dev", lit(None).cast("double"))
        .select(*_HISTORY_COLUMNS)
    )


def _fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Fill date gaps with a row count of 0. Each window partition holds at most one row per calendar day."""
    gap_end_expr = "nvl(lead(day) OVER (PARTITION BY table_name ORDER BY day) - 1, day) AS last_quiet_day"
    return (
        daily_df.selectExpr("table_name", "day AS busy_day", "rows", gap_end_expr)
        .selectExpr("*", "explode(sequence(busy_day, last_quiet_day)) AS day")
        .selectExpr("table_name", "day", "if(day = busy_day, rows, 0) AS rows")
    )


def flag_anomalies(
    history_df: DataFrame,
    window_days: int = 84,
    min_days: int = 8,
    threshold: float = 5,
) -> DataFrame:
    """Score each daily metric against a rolling baseline of the preceding ``window_days``.

    The expected value is the window median; volume is compared only with the same weekday. The spread
    is estimated from the interquartile range so that past anomalies do not mask new ones, and is
    floored at the sampling error for a day of that size. ``score`` is a robust z-score: the deviation
    divided by the spread. It is null until the baseline contains at least ``min_days`` days.
    """
    trailing_window = f"""OVER (
        PARTITION BY table_name, field, metric, if(metric = 'volume', weekday(day), 0)
        ORDER BY unix_date(day) RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING)"""
    rolling_stats_df = history_df.select(
        "*",
        *named(
            known_days=f"count(1) {trailing_window}",
            quartiles=f"percentile(value, array(0.25, 0.5, 0.75)) {trailing_window}",
            usual_std_dev=f"percentile(sample_std_dev, 0.75) {trailing_window}",
            pooled_rate=f"(sum(value * sample_size) {trailing_window} + 1) / (sum(sample_size) {trailing_window} + 2)",
        ),
    )
    sampling_error = """CASE metric
        WHEN 'volume' THEN sqrt(quartiles[1] + 1)
        WHEN 'mean' THEN usual_std_dev / sqrt(sample_size)
        ELSE sqrt(pooled_rate * (1 - pooled_rate) / sample_size) + 0.5 / sample_size END"""
    spread = f"greatest((quartiles[2] - quartiles[0]) / {_IQR_IN_STD_DEVS}, {sampling_error}, 1E-6 * abs(quartiles[1]), 1E-9)"
    baselines = named(
        expected=f"if(known_days >= {min_days}, quartiles[1], NULL)",
        spread=f"if(known_days >= {min_days}, {spread}, NULL)",
    )
    return (
        rolling_stats_df.select(
            "table_name", "field", "metric", "day", "value", *baselines
        )
        .selectExpr("*", "(value - expected) / spread AS score")
        .selectExpr("*", f"nvl(abs(score) > {threshold}, false) AS is_anomaly")
    )


def diagnose_days(scored_df: DataFrame) -> DataFrame:
    """Return the most likely ``incident`` and its evidence for each table and day with an anomaly.

    Causes are prioritized in ``_INCIDENT_CONDITIONS`` order, because duplicate keys explain extra rows
    and missing rows can affect every other metric. Ties are broken by the highest absolute score.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN {priority}"
        for priority, condition in enumerate(_INCIDENT_CONDITIONS.values())
    )
    anomalies_df = scored_df.where("is_anomaly").withColumn(
        "cause", expr(f"CASE {when_clauses} END")
    )
    top_anomaly_expr = (
        "min(struct(cause, -abs(score), field, metric, value, expected, score))"
    )
    daily_df = anomalies_df.groupBy("table_name", "day").agg(
        *named(sign=top_anomaly_expr, anomalies="count(1)")
    )
    evidence_cols = [
        f"sign.{name}" for name in ("field", "metric", "value", "expected", "score")
    ]
    incident = lit(list(_INCIDENT_CONDITIONS))[col("sign.cause")].alias("incident")
    return daily_df.select("table_name", "day", incident, *evidence_cols, "anomalies")
