"""DuckDB SQL for the expected results of the jobs in ``streams`` after all input has been processed."""

from colcensus.jobs.sql_parts import (
    CUTOFF,
    build_stats_cte,
    build_full_profile_sql,
    build_divide_half_up_sql,
    build_unpivot_ctes,
    build_pattern_sql,
)

RENTALS_PROFILE = build_full_profile_sql("rental", build_unpivot_ctes("rentals"))

TILL_COLUMN_STATS = f"""
    WITH {build_unpivot_ctes(tills="SELECT * EXCLUDE (line_id) FROM till_imports")}, {build_stats_cte()}
    SELECT field, rec_count, fill_count, min_length, max_length, ave_length, is_numeric, is_timestamp,
        numeric_min, numeric_max, timestamp_min, timestamp_max
    FROM figures WHERE rec_count > 0"""

DAILY_FILL = f"""
    WITH {build_unpivot_ctes("payments", carry="struct_pack(paid_at, last_update)")}
    SELECT carried.paid_at::DATE AS paid_day, field, count(*) AS rec_count,
        count(*) FILTER (epoch_us(carried.last_update) - epoch_us(carried.paid_at) > 86400000000) AS late_count,
        count(nullif(text, '')) AS fill_count, {build_divide_half_up_sql("fill_count", "rec_count")} AS fill_rate
    FROM cells GROUP BY paid_day, field"""

NEW_PATTERN_ALERTS = f"""
    WITH {build_unpivot_ctes("payments", carry="struct_pack(payment_id, last_update)")},
    watched AS (
        SELECT carried.payment_id, carried.last_update, field, text AS value_text, {build_pattern_sql()} AS pattern
        FROM cells WHERE field IN ('pay_method', 'voucher_code') AND text IS NOT NULL)
    FROM (FROM watched WHERE last_update >= {CUTOFF})
    ANTI JOIN (FROM watched WHERE last_update < {CUTOFF}) USING (field, pattern)"""

DUPLICATE_PAYMENTS = """
    SELECT payment_id, count(*) AS freq, min(last_update) AS first_seen, max(last_update) AS last_seen,
        count(DISTINCT amount) > 1 AS amounts_differ
    FROM payments GROUP BY payment_id HAVING freq > 1"""
