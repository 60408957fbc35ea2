"""DuckDB SQL for the expected results of the jobs in ``storage``."""

from colcensus.jobs.sql_parts import (
    CUTOFF,
    build_stats_cte,
    build_full_profile_sql,
    build_unpivot_ctes,
    build_size_profile_sql,
)

_PAST_PAYMENTS = (
    f"SELECT * EXCLUDE (amount, pay_method) FROM payments WHERE last_update < {CUTOFF}"
)

UPSERTED_PROFILE = f"""
    FROM {build_size_profile_sql("rental", build_unpivot_ctes("branches", payments=_PAST_PAYMENTS))}
    UNION ALL
    FROM {build_size_profile_sql("rental", build_unpivot_ctes(payments="SELECT amount, pay_method FROM payments"))}"""

APPENDED_PROFILES = f"""
    SELECT '2023' AS ver, *
    FROM {build_size_profile_sql("rental", build_unpivot_ctes(rentals=f"SELECT * FROM rentals WHERE rented_at < {CUTOFF}"))}
    UNION ALL
    SELECT '2024', * FROM {build_size_profile_sql("rental", build_unpivot_ctes("rentals"))}"""

REPLACED_PROFILE = (
    f"""FROM {build_size_profile_sql("hr", build_unpivot_ctes("employees"))}"""
)

_PAST_SALARIES = f"SELECT * FROM salaries WHERE from_date < {CUTOFF}"

DUPLICATE_PROFILE_KEYS = f"""
    SELECT table_schema, table_name, field, count(*) AS copies,
        min(rec_count) AS min_rec_count, max(rec_count) AS max_rec_count,
        min(cardinality) AS min_cardinality, max(cardinality) AS max_cardinality
    FROM (
        FROM {build_size_profile_sql("hr", build_unpivot_ctes("employees", salaries=_PAST_SALARIES))}
        UNION ALL
        FROM {build_size_profile_sql("hr", build_unpivot_ctes(salaries="SELECT emp_no, salary, bonus FROM salaries"))})
    GROUP BY ALL HAVING copies > 1"""

TABLE_OVERVIEW = f"""
    WITH {build_unpivot_ctes("employees", "salaries", "till_imports", "member_surveys")}, {build_stats_cte()}
    SELECT table_name, rec_count, count(*) AS column_count,
        count(*) FILTER (is_numeric = 1) AS numeric_columns,
        count(*) FILTER (is_timestamp = 1) AS timestamp_columns,
        count(*) FILTER (fill_count < rec_count) AS incomplete_columns,
        count(*) FILTER (rec_count > 0 AND fill_count = 0) AS unfilled_columns,
        count(*) FILTER (cardinality = 1) AS constant_columns,
        count(*) FILTER (rec_count > 0 AND cardinality = rec_count) AS unique_columns
    FROM flags GROUP BY table_name, rec_count"""

_KIND = "CASE WHEN is_numeric = 1 THEN 'numeric' WHEN is_timestamp = 1 THEN 'timestamp' ELSE 'other' END AS kind"
_PROFILE_OF_2023 = build_full_profile_sql(
    "rental",
    build_unpivot_ctes(payments=f"SELECT * FROM payments WHERE last_update < {CUTOFF}"),
)

PROFILE_CHANGES = f"""
    SELECT table_schema, table_name, field,
        concat_ws(',',
            if(n.kind != o.kind, 'kind', NULL),
            if(abs(round(10000 * n.fill_rate) - round(10000 * o.fill_rate)) > 100, 'fill_rate', NULL),
            if(o.cardinality = o.rec_count AND n.cardinality < n.rec_count, 'no_longer_unique', NULL),
            if(n.max_length > o.max_length, 'longer', NULL),
            if(n.numeric_min < o.numeric_min OR n.numeric_max > o.numeric_max, 'wider_range', NULL),
            if(n.popular_patterns != o.popular_patterns, 'patterns', NULL)) AS changes,
        o.kind AS old_kind, n.kind AS new_kind, o.rec_count AS old_rec_count, n.rec_count AS new_rec_count,
        o.fill_rate AS old_fill_rate, n.fill_rate AS new_fill_rate
    FROM (SELECT *, {_KIND} FROM ({_PROFILE_OF_2023})) o
    JOIN (SELECT *, {_KIND} FROM ({build_full_profile_sql("rental", build_unpivot_ctes("payments"))})) n
    USING (table_schema, table_name, field)"""
