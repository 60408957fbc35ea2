"""DuckDB reference queries for the jobs in ``discovery``."""

from colcensus.jobs.sql_parts import FIELDS_WITH_CELLS, build_unpivot_ctes

SHARED_VALUES = f"""
    WITH {build_unpivot_ctes("branches", "members", "rentals", "payments", "employees", "till_imports")},
    sets AS (
        SELECT table_name, field, text, count(*) OVER (PARTITION BY table_name, field) AS size
        FROM cells WHERE column_type IN ('BIGINT', 'VARCHAR') AND text != '' GROUP BY table_name, field, text),
    row_counts AS (SELECT table_name, max(cell) AS rec_count FROM cells GROUP BY table_name)
    SELECT a.table_name, a.field, b.table_name AS other_table, b.field AS other_field,
        a.size AS cardinality, b.size AS other_cardinality, count(*) AS shared_values,
        count(*) / a.size AS containment, b.size = rec_count AS other_is_unique
    FROM sets a JOIN sets b ON a.text = b.text AND a.table_name != b.table_name
    JOIN row_counts ON row_counts.table_name = b.table_name
    GROUP BY a.table_name, a.field, b.table_name, b.field, a.size, b.size, rec_count"""

_RELATED_TABLES = build_unpivot_ctes(
    "branches",
    "members",
    "rentals",
    "payments",
    "employees",
    "salaries",
    "till_imports",
    "member_surveys",
)

VALUE_DOMAINS = f"""
    WITH RECURSIVE {_RELATED_TABLES},
    sets AS (
        SELECT table_name || '.' || field AS ref, nullif(text, '') AS member,
            count(member) OVER (PARTITION BY ref) AS size
        FROM {FIELDS_WITH_CELLS} WHERE column_type = 'VARCHAR' OR column_type LIKE '%INT%' GROUP BY ref, member),
    links AS (
        SELECT a.ref, b.ref AS other FROM sets a JOIN sets b ON a.member = b.member AND a.ref != b.ref
        GROUP BY a.ref, b.ref, a.size, b.size HAVING 2 * count(*) >= a.size + b.size - count(*)),
    reachable(column_ref, ref) AS (
        SELECT DISTINCT ref, ref FROM sets
        UNION
        SELECT column_ref, other FROM reachable JOIN links USING (ref))
    SELECT column_ref, min(ref) AS group_name, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.ref = column_ref) AS link_count
    FROM reachable GROUP BY column_ref"""

FUNCTIONAL_DEPENDENCIES = f"""
    WITH {build_unpivot_ctes("employees", "members")},
    every_cell AS (SELECT table_name, field, cell, coalesce(cell, 0) AS row_no, text FROM {FIELDS_WITH_CELLS}),
    pairs AS (
        SELECT table_name, a.field AS determinant, b.field AS dependent, a.text AS given, b.text, count(a.cell) AS freq
        FROM every_cell a JOIN every_cell b USING (table_name, row_no) WHERE a.field != b.field GROUP BY ALL),
    grouped AS (
        SELECT table_name, determinant, dependent, given, sum(freq) AS size, sum(freq) - max(freq) AS surplus
        FROM pairs GROUP BY ALL)
    SELECT table_name, determinant, dependent, count(*) FILTER (size > 0) AS group_count,
        count(*) FILTER (surplus > 0) AS conflicting_groups, sum(surplus)::BIGINT AS violating_rows,
        sum(surplus) = 0 AS holds
    FROM grouped GROUP BY ALL"""
