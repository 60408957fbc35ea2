"""DuckDB reference queries for the jobs in ``history``."""

from colcensus.jobs.sql_parts import (
    CUTOFF,
    EXACT_NUMBER,
    SIZE_AGGREGATES,
    build_unpivot_ctes,
    build_pattern_sql,
)

MONTHLY_PROFILES = f"""
    WITH {build_unpivot_ctes("payments", carry="date_trunc('month', paid_at)::DATE")},
    counted AS (SELECT *, count(text) OVER (PARTITION BY carried, field, text) AS freq FROM cells)
    SELECT carried AS month_start, field, {SIZE_AGGREGATES},
        first(text ORDER BY freq DESC, text) AS top_value, max(freq) AS top_freq
    FROM counted GROUP BY ALL"""

CUMULATIVE_YEARLY_PROFILES = f"""
    WITH {build_unpivot_ctes("payments", carry="year(last_update)::INT")},
    so_far AS (
        SELECT *, if({EXACT_NUMBER}, text, NULL)::DOUBLE AS num
        FROM cells JOIN (SELECT DISTINCT carried AS batch_year FROM cells) ON carried <= batch_year)
    SELECT batch_year, field, {SIZE_AGGREGATES}, avg(num) AS numeric_mean, stddev_pop(num) AS numeric_std_dev,
        list(num ORDER BY num NULLS LAST)[(count(num) + 1) // 2] AS numeric_median
    FROM so_far GROUP BY ALL"""

_PERIODS = build_unpivot_ctes("payments", carry=f"paid_at < {CUTOFF}")

VALUE_DRIFT = f"""
    WITH {_PERIODS},
    counted AS (
        SELECT field, text, if({EXACT_NUMBER}, text, NULL)::DECIMAL(38, 2) AS num,
            count(*) FILTER (carried) AS old, count(*) FILTER (NOT carried) AS new
        FROM cells GROUP BY ALL),
    shares AS (
        SELECT *, old / nullif(sum(old) OVER col, 0) AS old_share, new / nullif(sum(new) OVER col, 0) AS new_share
        FROM counted WINDOW col AS (PARTITION BY field)),
    gaps AS (
        SELECT field, abs(sum(old) OVER below / nullif(sum(old) OVER col, 0)
            - sum(new) OVER below / nullif(sum(new) OVER col, 0)) AS gap
        FROM counted WHERE num IS NOT NULL
        WINDOW col AS (PARTITION BY field), below AS (PARTITION BY field ORDER BY num))
    SELECT field,
        sum(old_share * if(text != '', 1, 0)) AS old_fill_rate, sum(new_share * if(text != '', 1, 0)) AS new_fill_rate,
        count(text) FILTER (old = 0) AS new_values, count(text) FILTER (new = 0) AS lost_values,
        count(text) FILTER (old > 0 AND new > 0) AS kept_values,
        sum(abs(old_share - new_share)) / 2 AS variation_distance, any_value(ks) AS ks_distance
    FROM fields LEFT JOIN shares USING (field)
    LEFT JOIN (SELECT field, max(gap) AS ks FROM gaps GROUP BY field) USING (field) GROUP BY field"""

PATTERN_DRIFT = f"""
    WITH {_PERIODS},
    counted AS (
        SELECT field, {build_pattern_sql()} AS pattern,
            count(*) FILTER (carried) AS old_freq, count(*) FILTER (NOT carried) AS new_freq
        FROM cells WHERE field IN ('pay_method', 'voucher_code') AND text IS NOT NULL GROUP BY ALL)
    SELECT field, pattern, CASE WHEN old_freq = 0 THEN 'new' WHEN new_freq = 0 THEN 'gone' ELSE 'kept' END AS status,
        old_freq, new_freq,
        old_freq / nullif(sum(old_freq) OVER (PARTITION BY field), 0) AS old_share,
        new_freq / nullif(sum(new_freq) OVER (PARTITION BY field), 0) AS new_share
    FROM counted"""
