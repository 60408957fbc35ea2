"""SQL fragments shared by the jobs' DuckDB reference queries.

The queries are deliberately naive. They process each cell as text, use full sorts and joins,
and share no code with the Spark operators, so the two implementations do not share bugs.
"""

from __future__ import annotations

CUTOFF = "DATE '2024-01-01'"
EXACT_NUMBER = "(column_type LIKE '%INT%' OR column_type LIKE 'DECIMAL%')"
STRING = "column_type = 'VARCHAR'"

NUMERIC = "regexp_full_match(text, '[-+]?[0-9]+([.][0-9]+)?')"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_IS_VALID_DATE = "text NOT LIKE '0000%' AND try_cast(text[:10] AS DATE) IS NOT NULL"
TIMESTAMP = (
    f"(regexp_full_match(text, '{_DATE_PATTERN} {_TIME_PATTERN}') AND {_IS_VALID_DATE})"
)
LENIENT_TIMESTAMP = f"(regexp_full_match(text, '{_DATE_PATTERN}([ T]{_TIME_PATTERN}([.][0-9]{{1,6}})?)?') AND {_IS_VALID_DATE})"

SIZE_AGGREGATES = """
    count(cell) AS rec_count, count(nullif(text, '')) AS fill_count, count(DISTINCT text) AS cardinality,
    min(strlen(text)) AS min_length, max(strlen(text)) AS max_length"""
FIELDS_WITH_CELLS = "fields LEFT JOIN cells USING (table_name, field, column_type)"

FILMS_AS_SCALARS = """
    SELECT * REPLACE (
        restored::INT AS restored, hex(poster) AS poster, to_json(features) AS features,
        json_merge_patch('{}', to_json(specs)) AS specs)
    FROM films"""

_DIGITS = "regexp_replace(split_part(raw, 'e', 1), '[-.]', '', 'g')"
_EXPONENT = "split_part(raw, 'e', 2)::INT"
_TEXT = f"""
    CASE WHEN column_type NOT IN ('FLOAT', 'DOUBLE') THEN raw
        WHEN raw LIKE '%nan' THEN 'NaN'
        WHEN raw LIKE '%inf' THEN replace(raw, 'inf', 'Infinity')
        WHEN raw = '-0.0' THEN '0'
        WHEN raw LIKE '%e-%' THEN regexp_extract(raw, '^-?') || '0.' || repeat('0', -1 - {_EXPONENT}) || {_DIGITS}
        WHEN raw LIKE '%e%' THEN regexp_extract(raw, '^-?') || rpad({_DIGITS}, {_EXPONENT} + 1, '0')
        ELSE regexp_replace(raw, '[.]0$', '') END"""


def build_unpivot_ctes(*tables: str, carry: str = "NULL", **relations: str) -> str:
    """Build the ``fields`` and ``cells`` CTEs that unpivot the given tables and named ``SELECT`` statements.

    Each ``cells`` row has the value as ``text``, the source row number as ``cell`` and ``carry`` as ``carried``.
    """
    sources = {table: f"SELECT * FROM {table}" for table in tables} | relations
    fields_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, column_name AS field, column_type FROM (DESCRIBE {source})"
        for name, source in sources.items()
    )
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, cell, carried, raw_field AS field, raw
        FROM (SELECT row_number() OVER () AS cell, {carry} AS carried, COLUMNS(*)::VARCHAR FROM ({source}))
        UNPIVOT INCLUDE NULLS (raw FOR raw_field IN (COLUMNS(* EXCLUDE (cell, carried))))"""
        for name, source in sources.items()
    )
    return f"""
        fields AS ({fields_sql}),
        cells AS (SELECT * EXCLUDE (raw), {_TEXT} AS text FROM ({unpivot_sql}) JOIN fields USING (table_name, field))"""


def build_truncate_sql(limit: int = 100) -> str:
    return f"(substring(text, 1, {limit}) || if(strlen(text) > {limit}, '...', ''))"


def build_pattern_sql(limit: int = 100) -> str:
    pattern_sql = build_truncate_sql(limit)
    for char_range, symbol in {"0-9": "9", "A-Z": "A", "a-z": "a"}.items():
        pattern_sql = (
            f"regexp_replace({pattern_sql}, '[{char_range}]', '{symbol}', 'g')"
        )
    return pattern_sql


def build_divide_half_up_sql(numerator: str, denominator: str, digits: int = 4) -> str:
    """Build an expression that divides two integers, rounding half away from zero to ``digits`` decimal places."""
    scaled_quotient = f"(2 * abs({numerator})::HUGEINT * {10**digits} + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({scaled_quotient}) / {10**digits})"


def build_top_values_sql(
    alias: str, value_expr: str, limit: int = 5, order: str = "DESC", least: int = 1
) -> str:
    """Build a subquery concatenating the ``limit`` most or least frequent values of ``value_expr`` per column."""
    return f"""(
        SELECT table_name, field, string_agg(entry, ', ' ORDER BY freq {order}, entry) AS {alias}
        FROM (
            SELECT table_name, field, {value_expr} AS entry, count(*) AS freq FROM cells
            GROUP BY table_name, field, entry HAVING freq >= {least}
            QUALIFY row_number() OVER (
                PARTITION BY table_name, field ORDER BY freq {order}, entry NULLS FIRST) <= {limit})
        GROUP BY ALL)"""


def build_stats_cte(digits: int = 4, lenient: bool = False) -> str:
    """Build the ``figures`` CTE with all per-column profile statistics except the mode and pattern lists."""
    count_column = "fill_count" if lenient else "rec_count"
    scaled_sum = "sum(try_cast(try_cast(text AS DECIMAL(24, 6)) * 1000000 AS HUGEINT))"
    return f"""
        flags AS (
            SELECT table_name, field, {SIZE_AGGREGATES},
                {build_divide_half_up_sql("count(nullif(text, ''))", "count(cell)", digits)} AS fill_rate,
                {build_divide_half_up_sql("sum(strlen(text))", "count(text)", digits)} AS ave_length,
                ({count_column} > 0 AND count(*) FILTER ({NUMERIC}) = {count_column})::INT AS is_numeric,
                ({count_column} > 0 AND count(*) FILTER ({LENIENT_TIMESTAMP if lenient else TIMESTAMP}) = {count_column})::INT
                    AS is_timestamp
            FROM {FIELDS_WITH_CELLS} GROUP BY table_name, field),
        numbers AS (
            SELECT table_name, field, min(text::DOUBLE) AS numeric_min, max(text::DOUBLE) AS numeric_max,
                if(bool_and(regexp_full_match(text, '[-+]?[0-9]{{1,17}}([.][0-9]{{1,6}})?')),
                    {build_divide_half_up_sql(scaled_sum, "(count(*) * 1000000)", digits)},
                    round(avg(text::DOUBLE), {digits})) AS numeric_mean,
                round(stddev_pop(text::DOUBLE), {digits}) AS numeric_std_dev,
                list_sort(list(text::DOUBLE)) AS sorted
            FROM cells JOIN flags USING (table_name, field) WHERE is_numeric = 1 AND text != ''
            GROUP BY table_name, field),
        times AS (
            SELECT table_name, field,
                min(try_cast(text AS TIMESTAMP)) AS timestamp_min, max(try_cast(text AS TIMESTAMP)) AS timestamp_max
            FROM cells JOIN flags USING (table_name, field) WHERE is_timestamp = 1 GROUP BY table_name, field),
        figures AS (
            SELECT * EXCLUDE (sorted),
                sorted[(len(sorted) + 2) // 4] AS numeric_lower_quartile,
                sorted[(2 * len(sorted) + 2) // 4] AS numeric_median,
                sorted[(3 * len(sorted) + 2) // 4] AS numeric_upper_quartile
            FROM flags LEFT JOIN numbers USING (table_name, field) LEFT JOIN times USING (table_name, field))"""


def build_full_profile_sql(
    table_schema: str,
    unpivot_ctes: str,
    *,
    version: str = "1.0.0",
    clip: int = 100,
    modes: int = 5,
    patterns: int = 5,
    digits: int = 4,
) -> str:
    """Build the 25-field profile query over the CTEs from :func:`build_unpivot_ctes`."""
    return f"""
        WITH {unpivot_ctes}, {build_stats_cte(digits)}
        SELECT '{version}' AS ver, '{table_schema}' AS table_schema, table_name, field,
            rec_count, fill_count, fill_rate, cardinality, modes, min_length, max_length, ave_length,
            is_numeric, is_timestamp, numeric_min, numeric_max, numeric_mean, numeric_std_dev,
            numeric_lower_quartile, numeric_median, numeric_upper_quartile, timestamp_min, timestamp_max,
            popular_patterns, rare_patterns
        FROM figures
        LEFT JOIN {build_top_values_sql("modes", build_truncate_sql(clip), modes)} USING (table_name, field)
        LEFT JOIN {build_top_values_sql("popular_patterns", build_pattern_sql(clip), patterns)} USING (table_name, field)
        LEFT JOIN {build_top_values_sql("rare_patterns", build_pattern_sql(clip), patterns, "ASC")} USING (table_name, field)"""


def build_size_profile_sql(table_schema: str, unpivot_ctes: str) -> str:
    """Build a subquery with a profile's key columns, counts and lengths."""
    return f"""(
        WITH {unpivot_ctes}
        SELECT '{table_schema}' AS table_schema, table_name, field, {SIZE_AGGREGATES} FROM {FIELDS_WITH_CELLS} GROUP BY ALL)"""
