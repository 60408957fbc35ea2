"""DuckDB reference queries for the jobs in ``quality``."""

from colcensus.jobs.sql_parts import (
    CUTOFF,
    FIELDS_WITH_CELLS,
    NUMERIC,
    STRING,
    TIMESTAMP,
    build_unpivot_ctes,
    build_pattern_sql,
)

_UNIQUE_COLUMNS = build_unpivot_ctes(
    payments="SELECT payment_id FROM payments",
    rentals="SELECT rental_id FROM rentals",
    members="SELECT email FROM members",
)

DUPLICATE_VALUES = f"""
    WITH {_UNIQUE_COLUMNS}
    SELECT table_name, field, text AS value_text, count(text) AS freq FROM cells GROUP BY ALL HAVING freq > 1"""

NULL_CELLS = f"""
    WITH {build_unpivot_ctes("payments", "members", "salaries", carry="#1")}
    SELECT table_name, field, carried AS row_id FROM cells
    WHERE text IS NULL AND field IN ('amount', 'pay_method', 'first_name', 'email', 'to_date')"""

DUPLICATE_PAY_PERIODS = """
    SELECT emp_no, from_date, count(*) AS freq, count(DISTINCT salaries) AS versions
    FROM salaries GROUP BY ALL HAVING freq > 1"""

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field}' AS field, '{parent}' AS parent_table, '{key}' AS parent_field,
        child.{field}::VARCHAR AS value_text, count(*) AS freq
    FROM {table} child ANTI JOIN {parent} parent ON child.{field} = parent.{key}
    WHERE child.{field} IS NOT NULL GROUP BY ALL"""
    for table, field, parent, key in [
        ("rentals", "member_id", "members", "member_id"),
        ("rentals", "film_id", "films", "film_id"),
        ("payments", "member_id", "members", "member_id"),
        ("payments", "rental_id", "rentals", "rental_id"),
        ("salaries", "emp_no", "employees", "emp_no"),
        ("employees", "manager_no", "employees", "emp_no"),
    ]
)

DECLARED_RULE_OUTCOMES = f"""
    WITH {build_unpivot_ctes("branches", "members", "rentals", "payments", "employees", "salaries")},
    declared AS (
        SELECT * FROM {FIELDS_WITH_CELLS} JOIN (SELECT *, column_name AS field FROM catalog_columns) USING (table_name, field)
        WHERE table_schema = if(table_name IN ('employees', 'salaries'), 'hr', 'rental')),
    unique_values AS (
        SELECT table_schema, table_name, field, text, count(text) AS freq
        FROM declared WHERE column_key = 'UNI' GROUP BY ALL),
    primary_keys AS (
        SELECT table_schema, table_name, key_fields, key_values, count(cell) AS freq
        FROM (
            SELECT table_schema, table_name, cell,
                string_agg(field, ',' ORDER BY field) AS key_fields, list(text ORDER BY field) AS key_values
            FROM declared WHERE column_key = 'PRI' GROUP BY ALL)
        GROUP BY ALL)
    SELECT *, violations = 0 AS passed FROM (
        SELECT table_schema, table_name, field, 'not_null' AS rule_name, count(cell) - count(text) AS violations
        FROM declared WHERE is_nullable = 'NO' GROUP BY ALL
        UNION ALL
        SELECT table_schema, table_name, field, 'max_length', count(*) FILTER (length(text) > character_maximum_length)
        FROM declared WHERE {STRING} AND character_maximum_length IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT table_schema, table_name, field, 'unique', count(*) FILTER (freq > 1) FROM unique_values GROUP BY ALL
        UNION ALL
        SELECT table_schema, table_name, key_fields, 'primary_key', count(*) FILTER (freq > 1)
        FROM primary_keys GROUP BY ALL)"""

SUGGESTED_RULE_OUTCOMES = f"""
    WITH {build_unpivot_ctes("payments", carry=f"last_update < {CUTOFF}")},
    masked AS (SELECT *, {build_pattern_sql()} AS pattern, try_cast(text AS DECIMAL(38, 2)) AS num FROM cells),
    baseline AS (
        SELECT field, {STRING} AS is_string, count(text) = count(*) AS complete, min(num) AS lo, max(num) AS hi,
            count(DISTINCT text) <= 64 AS few,
            if(few, list(DISTINCT text), []) AS texts, list(DISTINCT pattern) AS patterns
        FROM masked WHERE carried GROUP BY field, column_type HAVING count(text) > 0),
    rules AS (
        SELECT *, unnest([
            if(complete, 'not_null', NULL), if(field IN ('amount', 'tax', 'points'), 'range', NULL),
            if(is_string, if(few, 'known_values', 'known_patterns'), NULL)]) AS rule_name
        FROM baseline)
    SELECT field, rule_name, count(cell) AS checked_rows,
        count(cell) FILTER (CASE rule_name
            WHEN 'not_null' THEN text IS NULL
            WHEN 'range' THEN num NOT BETWEEN lo AND hi
            WHEN 'known_values' THEN NOT list_contains(texts, text)
            ELSE NOT list_contains(patterns, pattern) END) AS violations
    FROM rules LEFT JOIN (FROM masked WHERE NOT carried) USING (field) WHERE rule_name IS NOT NULL GROUP BY ALL"""

DUPLICATE_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rec_count, count(*) AS distinct_rows,
        count(*) FILTER (copies > 1) AS repeated_groups, coalesce(max(copies), 0) AS max_copies
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""
    for table in ("payments", "salaries", "till_imports", "member_surveys")
)

VALIDATED_LOAD_TOTALS = """
    SELECT if(failed_checks = '', 'accepted', 'quarantine') AS destination, failed_checks,
        count(*) AS row_count, count(DISTINCT payment_id) AS distinct_ids, sum(amount) AS total_amount
    FROM (
        SELECT *, concat_ws(',', if(pay_method IS NULL, 'not_null', NULL),
            if(count(*) OVER (PARTITION BY payment_id) > 1, 'unique', NULL)) AS failed_checks
        FROM payments)
    GROUP BY ALL"""

TYPED_LOAD_REPORT = f"""
    WITH {build_unpivot_ctes("till_imports")},
    judged AS (
        SELECT field, cell, text, CASE WHEN {NUMERIC} THEN 'numeric' WHEN {TIMESTAMP} THEN 'timestamp'
            WHEN text != '' THEN 'other' END AS form
        FROM {FIELDS_WITH_CELLS} WHERE {STRING}),
    kinds AS (
        SELECT field, CASE WHEN count(form) = 0 THEN 'other'
            WHEN count(*) FILTER (form = 'numeric') >= 0.95 * count(form) THEN 'numeric'
            WHEN count(*) FILTER (form = 'timestamp') >= 0.95 * count(form) THEN 'timestamp' ELSE 'other' END AS kind
        FROM judged GROUP BY field),
    tested AS (
        SELECT *, (kind != 'other' AND form != kind) IS TRUE AS bad,
            NOT bool_or(bad) OVER (PARTITION BY cell) AS loaded,
            if(loaded AND kind = 'numeric', nullif(text, ''), NULL)::DOUBLE AS num,
            if(loaded AND kind = 'timestamp', nullif(text, ''), NULL)::TIMESTAMP AS ts
        FROM judged JOIN kinds USING (field))
    SELECT field, kind, count(*) FILTER (bad) AS bad_values, count(cell) FILTER (loaded) AS loaded_rows,
        count(if(kind = 'other', text, form)) FILTER (loaded) AS loaded_values,
        min(num) AS numeric_min, max(num) AS numeric_max, min(ts) AS timestamp_min, max(ts) AS timestamp_max
    FROM tested GROUP BY ALL"""

TYPE_BLOCKERS = f"""
    WITH {build_unpivot_ctes("till_imports", "members", carry="#1")},
    kinds AS (
        SELECT table_name, field, CASE WHEN 2 * count(*) FILTER ({NUMERIC}) > count(*) THEN 'numeric'
            WHEN 2 * count(*) FILTER ({TIMESTAMP}) > count(*) THEN 'timestamp' END AS likely_kind
        FROM cells WHERE {STRING} GROUP BY ALL)
    SELECT table_name, field, likely_kind, text AS value_text, count(*) AS freq, min(carried) AS first_id
    FROM cells JOIN kinds USING (table_name, field)
    WHERE likely_kind IS NOT NULL AND if(likely_kind = 'numeric', {NUMERIC}, {TIMESTAMP}) IS NOT TRUE GROUP BY ALL"""

RARE_PATTERN_ROWS = f"""
    WITH {build_unpivot_ctes("members", "payments", carry="#1")}
    SELECT table_name, field, carried AS row_id, text AS value_text, {build_pattern_sql()} AS pattern,
        count(*) OVER (PARTITION BY field, pattern) AS pattern_freq
    FROM cells WHERE field IN ('phone', 'postal_code', 'voucher_code') AND text != ''
    QUALIFY 50 * pattern_freq < count(*) OVER (PARTITION BY field)"""

UNUSUAL_ROW_SCORES = f"""
    WITH {build_unpivot_ctes("members", carry="member_id")},
    counted AS (
        SELECT carried AS member_id, field, count(*) OVER (PARTITION BY field, {build_pattern_sql()}) AS freq,
            count(*) OVER (PARTITION BY field) AS total
        FROM cells WHERE {STRING})
    SELECT member_id, sum(-ln(freq / total)) AS score,
        first(field ORDER BY freq, field) AS rarest_field, min(freq) AS rarest_freq
    FROM counted GROUP BY member_id"""


def _build_outcome_sql(table: str, field: str, test_name: str) -> str:
    violation_queries = {
        "not_null": f"SELECT 1 AS freq FROM {table} WHERE {field} IS NULL",
        "unique": f"SELECT count({field}) AS freq FROM {table} GROUP BY {field} HAVING freq > 1",
        "unique_combination": f"SELECT count(*) AS freq FROM {table} GROUP BY {field} HAVING freq > 1",
    }
    return f"""
        SELECT '{table}' AS table_name, '{field}' AS field, '{test_name}' AS test_name,
            if(count(*) = 0, 'pass', 'fail') AS status, count(*) AS violations,
            coalesce(sum(freq), 0)::BIGINT AS failing_rows
        FROM ({violation_queries[test_name]})"""


DECLARED_TEST_OUTCOMES = " UNION ALL ".join(
    [
        *(
            _build_outcome_sql(*column.split("."), test_name)
            for column in (
                "members.member_id",
                "members.email",
                "payments.payment_id",
                "payments.rental_id",
            )
            for test_name in ("unique", "not_null")
        ),
        "SELECT 'salaries', 'id', unnest(['unique', 'not_null']), 'error', NULL, NULL",
        _build_outcome_sql("salaries", "emp_no,from_date", "unique_combination"),
        _build_outcome_sql("till_imports", "receipt_no,line_no", "unique_combination"),
        _build_outcome_sql(
            "members", "first_name,last_name,birth_date", "unique_combination"
        ),
    ]
)
