"""DuckDB reference queries for the jobs in ``contents``."""

from colcensus.jobs.sql_parts import (
    FIELDS_WITH_CELLS,
    FILMS_AS_SCALARS,
    LENIENT_TIMESTAMP,
    NUMERIC,
    STRING,
    TIMESTAMP,
    build_truncate_sql,
    build_divide_half_up_sql,
    build_unpivot_ctes,
    build_pattern_sql,
    build_top_values_sql,
)

FILM_CELL_TEXTS = f"""
    WITH {build_unpivot_ctes(films=FILMS_AS_SCALARS, carry="film_id")}
    SELECT carried AS film_id, field, text AS cell_text FROM cells"""

STACKED_CELLS = f"""
    WITH {build_unpivot_ctes("members", "employees", carry="#1")}
    SELECT table_name, carried AS row_id, field, {build_truncate_sql()} AS clipped, {build_pattern_sql()} AS pattern,
        (text != '') IS TRUE AS is_filled, {NUMERIC} IS TRUE AS looks_numeric
    FROM cells"""

FILL_AND_CARDINALITY = f"""
    WITH {build_unpivot_ctes("orders", "lineitem")}
    SELECT table_name, field, count(cell) AS rec_count, count(nullif(text, '')) AS fill_count,
        {build_divide_half_up_sql("fill_count", "rec_count")} AS fill_rate, count(DISTINCT text) AS cardinality
    FROM {FIELDS_WITH_CELLS} GROUP BY table_name, field"""

VALUE_FREQUENCIES = f"""
    WITH {build_unpivot_ctes("payments")}
    SELECT field, {build_truncate_sql()} AS clipped, count(*) AS freq FROM cells GROUP BY ALL"""

PATTERN_FREQUENCIES = f"""
    WITH {build_unpivot_ctes("members", "till_imports")}
    SELECT table_name, field, {build_pattern_sql()} AS pattern,
        count(*) AS freq, count(DISTINCT text) AS distinct_values, min(text) AS example
    FROM cells GROUP BY ALL"""

LOW_CARDINALITY_COLUMNS = f"""
    WITH {build_unpivot_ctes("payments", "rentals", "employees")}
    SELECT table_name, field, text AS value_text, count(*) AS freq, freq / sum(freq) OVER col AS share
    FROM cells GROUP BY table_name, field, text
    WINDOW col AS (PARTITION BY table_name, field) QUALIFY count(text) OVER col <= 64"""

REPEATED_MODES = f"""
    WITH {build_unpivot_ctes("members", "rentals")},
    repeated AS (SELECT table_name, field, {build_truncate_sql()}, count(*) AS freq FROM cells GROUP BY ALL HAVING freq > 1)
    FROM (
        SELECT table_name, field, count(freq) AS repeated_values, coalesce(sum(freq), 0)::BIGINT AS repeated_rows
        FROM fields LEFT JOIN repeated USING (table_name, field) GROUP BY ALL)
    LEFT JOIN {build_top_values_sql("modes", build_truncate_sql(), least=2)} USING (table_name, field)"""

COLUMN_KINDS = f"""
    WITH {build_unpivot_ctes("till_imports", "member_surveys")}
    SELECT table_name, field, count(cell) AS rec_count, count(nullif(text, '')) AS fill_count,
        count(*) FILTER ({NUMERIC}) AS numeric_count,
        count(*) FILTER ({TIMESTAMP}) AS timestamp_count,
        count(*) FILTER ({LENIENT_TIMESTAMP}) AS loose_timestamp_count,
        CASE WHEN fill_count = 0 THEN 'other' WHEN numeric_count = rec_count THEN 'numeric'
            WHEN timestamp_count = rec_count THEN 'timestamp' ELSE 'other' END AS strict_kind,
        CASE WHEN fill_count = 0 THEN 'other' WHEN numeric_count = fill_count THEN 'numeric'
            WHEN loose_timestamp_count = fill_count THEN 'timestamp' ELSE 'other' END AS lenient_kind
    FROM {FIELDS_WITH_CELLS} GROUP BY table_name, field"""

NARROWEST_TYPES = f"""
    WITH {build_unpivot_ctes("till_imports", "members", "salaries")},
    measured AS (
        SELECT table_name, field, count(cell) AS rec_count, count(text) AS fill_count,
            max(len(regexp_extract(text, '^[-+]?0*([0-9]*)', 1))) AS whole,
            max(len(split_part(text, '.', 2))) AS scale,
            bool_and(regexp_full_match(text, '[-+]?(0|[1-9][0-9]*)([.][0-9]+)?')) AND whole + scale <= 38 AS is_number,
            count(try_cast(text AS TINYINT)) AS tiny, count(try_cast(text AS SMALLINT)) AS small,
            count(try_cast(text AS INT)) AS medium,
            bool_and({LENIENT_TIMESTAMP}) FILTER (text IS NOT NULL) AS is_time,
            bool_or(regexp_matches(text[11:], '[1-9]')) AS has_clock,
            min(len(text)) AS shortest, max(len(text)) AS longest
        FROM (SELECT * REPLACE (nullif(text, '') AS text) FROM {FIELDS_WITH_CELLS}) GROUP BY table_name, field)
    SELECT table_name, field, fill_count,
        CASE WHEN is_number AND (scale > 0 OR whole > 18) THEN 'decimal(' || whole + scale || ',' || scale || ')'
            WHEN is_number THEN CASE fill_count
                WHEN tiny THEN 'tinyint' WHEN small THEN 'smallint' WHEN medium THEN 'int' ELSE 'bigint' END
            WHEN is_time THEN if(has_clock, 'timestamp', 'date')
            ELSE if(shortest = longest, 'char(', 'varchar(') || longest || ')' END AS sql_type,
        rec_count > 0 AND fill_count = rec_count AS is_required
    FROM measured"""

DISGUISED_MISSING = rf"""
    WITH {build_unpivot_ctes("members", "till_imports")}
    SELECT table_name, field, count(cell) - count(text) AS null_count, count(*) FILTER (text = '') AS empty_count,
        count(*) FILTER (regexp_full_match(text, '[ \t\r\n]+')) AS blank_count,
        count(*) FILTER (regexp_full_match(text, '(?i)[ \t\r\n]*(n/a|null|nan|-)[ \t\r\n]*')) AS placeholder_count,
        count(text) - empty_count - blank_count - placeholder_count AS real_count
    FROM {FIELDS_WITH_CELLS} WHERE {STRING} GROUP BY table_name, field"""

MISSING_COMBINATIONS = f"""
    WITH {build_unpivot_ctes("members", "payments")},
    gaps AS (
        SELECT table_name, cell,
            coalesce(string_agg(field, ',' ORDER BY field) FILTER (coalesce(text, '') = ''), '') AS missing_fields,
            (count(*) - count(nullif(text, '')))::INT AS missing_count
        FROM cells GROUP BY table_name, cell)
    SELECT table_name, missing_fields, missing_count, count(*) AS freq,
        freq / sum(freq) OVER (PARTITION BY table_name) AS share
    FROM gaps GROUP BY table_name, missing_fields, missing_count"""

_LEAVES = build_unpivot_ctes(
    specs="""SELECT specs.runtime AS "specs.runtime", specs.audio.codec AS "specs.audio.codec",
        specs.audio.channels AS "specs.audio.channels" FROM films""",
    features='SELECT unnest(features) AS "features[]" FROM films',
    vectors='SELECT unnest(embedding) AS "embedding[]" FROM embeddings',
)

LEAF_PROFILE = f"""
    WITH {_LEAVES},
    leaves AS (
        SELECT *, CASE WHEN {STRING} OR NOT {NUMERIC} THEN NULL
            WHEN column_type = 'FLOAT' THEN text::FLOAT::DOUBLE ELSE text::DOUBLE END AS num
        FROM {FIELDS_WITH_CELLS})
    SELECT if(table_name = 'vectors', 'embeddings', 'films') AS table_name, field,
        count(cell) AS value_count, count(nullif(text, '')) AS fill_count, count(DISTINCT text) AS cardinality,
        min(num) AS numeric_min, max(num) AS numeric_max
    FROM leaves GROUP BY ALL"""
