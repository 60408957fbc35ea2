"""DuckDB reference queries for the jobs in ``profiles``."""

from colcensus.jobs.sql_parts import (
    FIELDS_WITH_CELLS,
    FILMS_AS_SCALARS,
    build_truncate_sql,
    build_stats_cte,
    build_full_profile_sql,
    build_divide_half_up_sql,
    build_unpivot_ctes,
    build_pattern_sql,
    build_top_values_sql,
)

RENTAL_PROFILE = build_full_profile_sql(
    "rental", build_unpivot_ctes("branches", "members", "rentals", "payments")
)

TILL_PROFILE = build_full_profile_sql("landing", build_unpivot_ctes("till_imports"))

PAYMENTS_PROFILE = build_full_profile_sql("rental", build_unpivot_ctes("payments"))

QUESTIONNAIRE_PROFILE = build_full_profile_sql(
    "landing", build_unpivot_ctes("member_surveys")
)

HR_PROFILE = build_full_profile_sql("hr", build_unpivot_ctes("employees", "salaries"))

WAREHOUSE_PROFILE = build_full_profile_sql(
    "warehouse",
    build_unpivot_ctes(
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
        "events",
    ),
)

SHORT_MEMBERS_PROFILE = build_full_profile_sql(
    "rental",
    build_unpivot_ctes("members"),
    version="2.0",
    clip=12,
    modes=3,
    patterns=8,
    digits=2,
)

NAMED_COLUMNS_PROFILE = f"FROM ({RENTAL_PROFILE}) WHERE field IN ('member_id', 'city', 'amount', 'last_update')"

CATALOGUED_HR_PROFILE = f"""
    FROM ({HR_PROFILE}) p SEMI JOIN catalog_columns c
    ON (c.table_schema, c.table_name, c.column_name) = (p.table_schema, p.table_name, p.field)"""

_MIN_COLLATED_TEXT = "min(text) OVER (PARTITION BY field, strip_accents(replace(lower(text), 'ß', 'ss'))) AS text"

COLLATED_EMPLOYEES_PROFILE = f"""
    WITH spelled AS (WITH {build_unpivot_ctes("employees")} FROM cells),
    masked AS (SELECT table_name, field, {build_pattern_sql()} AS text FROM spelled),
    folded AS (
        WITH cells AS (SELECT table_name, field, {_MIN_COLLATED_TEXT} FROM spelled)
        FROM (SELECT field, count(DISTINCT text) AS cardinality FROM cells GROUP BY field)
        JOIN {build_top_values_sql("modes", build_truncate_sql())} USING (field)),
    formats AS (
        WITH cells AS (SELECT table_name, field, {_MIN_COLLATED_TEXT} FROM masked)
        FROM {build_top_values_sql("popular_patterns", "text")}
        JOIN {build_top_values_sql("rare_patterns", "text", order="ASC")} USING (table_name, field))
    SELECT bytewise.* REPLACE (
        coalesce(folded.cardinality, 0) AS cardinality, folded.modes AS modes,
        formats.popular_patterns AS popular_patterns, formats.rare_patterns AS rare_patterns)
    FROM ({build_full_profile_sql("hr", build_unpivot_ctes("employees"))}) bytewise
    LEFT JOIN folded USING (field) LEFT JOIN formats USING (field)"""

FIRST_STAGE = f"""
    SELECT * EXCLUDE (ver, numeric_min, numeric_max, numeric_mean, numeric_std_dev, timestamp_min, timestamp_max)
    FROM ({build_full_profile_sql("rental", build_unpivot_ctes("members", "rentals"))})"""

LENIENT_STATISTICS = f"""
    WITH {build_unpivot_ctes("till_imports", "rentals")}, {build_stats_cte(lenient=True)}
    SELECT table_name, field, rec_count, fill_count, is_numeric, is_timestamp,
        numeric_min, numeric_max, numeric_mean, numeric_std_dev,
        numeric_lower_quartile, numeric_median, numeric_upper_quartile, timestamp_min, timestamp_max
    FROM figures"""

_LONG_TEXTS = build_unpivot_ctes(
    documents="SELECT text FROM documents",
    pages="SELECT html FROM pages",
    conversations="SELECT text FROM conversations",
    films="SELECT synopsis FROM films",
)

LONG_TEXT_PROFILE = f"""
    WITH {_LONG_TEXTS}
    FROM (
        SELECT table_name, field, count(cell) AS rec_count,
            count(*) FILTER (strlen(text) > 100) AS marked_count, count(*) FILTER (length(text) > 100) AS cut_count,
            count(DISTINCT text) AS cardinality, count(DISTINCT {build_truncate_sql()}) AS clipped_cardinality,
            min(strlen(text)) AS min_length, max(strlen(text)) AS max_length,
            {build_divide_half_up_sql("sum(strlen(text))", "count(text)")} AS ave_length
        FROM {FIELDS_WITH_CELLS} GROUP BY ALL)
    LEFT JOIN {build_top_values_sql("modes", build_truncate_sql())} USING (table_name, field)"""

FILM_KINDS_AND_SIZES = f"""
    WITH {build_unpivot_ctes(films=FILMS_AS_SCALARS)}, {build_stats_cte()}
    SELECT field,
        CASE WHEN field = 'poster' THEN 'other' WHEN is_numeric = 1 THEN 'numeric'
            WHEN is_timestamp = 1 THEN 'timestamp' ELSE 'other' END AS kind,
        rec_count, fill_count, cardinality,
        min_length // if(field = 'poster', 2, 1) AS min_length, max_length // if(field = 'poster', 2, 1) AS max_length
    FROM flags"""

REQUESTED_COLUMNS = """
    SELECT request, table_schema, table_name, column_name AS field, ordinal_position
    FROM (
        SELECT 'schema' AS request, * FROM catalog_columns WHERE table_schema = 'rental'
        UNION ALL
        SELECT 'table', * FROM catalog_columns WHERE table_schema = 'hr' AND table_name = 'salaries'
        UNION ALL
        SELECT 'columns', * FROM catalog_columns
        WHERE table_schema = 'rental' AND column_name IN ('member_id', 'last_update', 'no_such_column'))"""
