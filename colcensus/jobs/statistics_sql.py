"""DuckDB SQL for the expected results of the jobs in ``statistics``."""

from colcensus.jobs.sql_parts import FIELDS_WITH_CELLS, EXACT_NUMBER, build_unpivot_ctes

_NUMBERS = f"""
    {build_unpivot_ctes("payments", "salaries", carry="#1")},
    numbers AS (
        SELECT table_name, field, carried AS row_id, try_cast(text AS DECIMAL(38, 2)) AS num
        FROM {FIELDS_WITH_CELLS} WHERE {EXACT_NUMBER}),
    sorted AS (
        SELECT table_name, field, count(num) AS n, list(num ORDER BY num NULLS LAST) AS nums
        FROM numbers GROUP BY ALL)"""

CUMULATIVE_DISTRIBUTION = f"""
    WITH {_NUMBERS}
    SELECT field, num, count(*) AS freq, (sum(freq) OVER (PARTITION BY field ORDER BY num))::BIGINT AS cum
    FROM numbers WHERE table_name = 'payments' AND num IS NOT NULL GROUP BY field, num"""

PERCENTILES = f"""
    WITH {_NUMBERS}
    SELECT table_name, field, pct, n AS value_count, (n * pct + 50) // 100 AS target_rank, nums[target_rank] AS num
    FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct FROM sorted)"""

HISTOGRAMS = f"""
    WITH {_NUMBERS},
    ranges AS (
        SELECT table_name, field, min(num) AS lo, max(num) - lo AS width FROM numbers
        WHERE field IN ('amount', 'tax', 'points', 'salary', 'bonus', 'pay_periods') AND num IS NOT NULL
        GROUP BY table_name, field),
    binned AS (
        SELECT table_name, field, num,
            if(width = 0, 0, least(19, ((num - lo) * 2000)::HUGEINT // (width * 100)::HUGEINT))::INT AS bin_no
        FROM numbers JOIN ranges USING (table_name, field) WHERE num IS NOT NULL)
    SELECT table_name, field, bin_no,
        lo + bin_no * width * 0.05 AS bin_start, lo + (bin_no + 1) * width * 0.05 AS bin_end, count(num) AS freq
    FROM (SELECT *, unnest(range(if(width = 0, 1, 20)))::INT AS bin_no FROM ranges)
    LEFT JOIN binned USING (table_name, field, bin_no) GROUP BY ALL"""

OUTLIER_ROWS = f"""
    WITH {_NUMBERS},
    quartiles AS (
        SELECT table_name, field, nums[(n + 2) // 4] AS q1, nums[(3 * n + 2) // 4] AS q3 FROM sorted
        WHERE field IN ('amount', 'points', 'salary', 'bonus') AND n >= 2)
    SELECT table_name, field, row_id, num, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM numbers JOIN quartiles USING (table_name, field) WHERE num NOT BETWEEN lower_fence AND upper_fence"""

DECIMAL_STATISTICS = f"""
    WITH {build_unpivot_ctes(tills="SELECT receipt_no, barcode, qty, unit_price, discount, line_total FROM till_imports")},
    numbers AS (
        SELECT field, cell,
            if(regexp_full_match(text, '[-+]?[0-9]{{1,24}}([.][0-9]{{1,4}})?'), text, NULL)::DECIMAL(38, 4) AS num,
            replace(num::VARCHAR, '.', '')::HUGEINT AS units
        FROM {FIELDS_WITH_CELLS})
    SELECT field, count(num) AS number_count, count(cell) - count(num) AS skipped_count,
        count(DISTINCT num) AS distinct_numbers, min(num) AS numeric_min, max(num) AS numeric_max,
        (sign(sum(units)) * ((2 * abs(sum(units)) + count(num)) // nullif(2 * count(num), 0)))::DECIMAL(33, 0) * 0.0001
            AS numeric_mean,
        list(num ORDER BY num NULLS LAST)[(count(num) + 1) // 2] AS numeric_median
    FROM numbers GROUP BY field"""

AMOUNTS_BY_MEMBER = """
    WITH commonest AS (
        SELECT member_id, first(amount ORDER BY freq DESC, amount) AS top_amount
        FROM (SELECT member_id, amount, count(*) AS freq FROM payments GROUP BY ALL) GROUP BY member_id)
    SELECT member_id, count(*) AS rec_count, count(DISTINCT amount) AS cardinality, top_amount,
        min(amount) AS numeric_min, max(amount) AS numeric_max,
        list_sort(list(amount))[(rec_count + 2) // 4] AS numeric_lower_quartile,
        list_sort(list(amount))[(2 * rec_count + 2) // 4] AS numeric_median,
        list_sort(list(amount))[(3 * rec_count + 2) // 4] AS numeric_upper_quartile,
        avg(amount) AS numeric_mean, stddev_pop(amount) AS numeric_std_dev
    FROM payments JOIN commonest USING (member_id) GROUP BY member_id, top_amount"""

CORRELATIONS = f"""
    WITH {build_unpivot_ctes("salaries", "member_surveys")},
    numbers AS (
        SELECT table_name, field, coalesce(cell, 0) AS cell, try_cast(text AS DOUBLE) AS num
        FROM {FIELDS_WITH_CELLS} WHERE {EXACT_NUMBER})
    SELECT table_name, a.field AS field_a, b.field AS field_b, count(a.num + b.num) AS pair_count,
        round(nullif(corr(a.num, b.num), 'NaN'), 6) AS pearson_r
    FROM numbers a JOIN numbers b USING (table_name, cell) WHERE a.field < b.field GROUP BY ALL"""

CATEGORY_ASSOCIATIONS = f"""
    WITH {build_unpivot_ctes("employees", "payments", "member_surveys")},
    categories AS (
        SELECT table_name, field FROM cells GROUP BY table_name, field HAVING count(DISTINCT text) BETWEEN 2 AND 64),
    chosen AS (SELECT * FROM cells JOIN categories USING (table_name, field) WHERE text IS NOT NULL),
    observed AS (
        SELECT table_name, a.field AS field_a, b.field AS field_b, a.text AS text_a, b.text AS text_b, count(*) AS n
        FROM chosen a JOIN chosen b USING (table_name, cell) WHERE a.field < b.field GROUP BY ALL),
    measured AS (
        SELECT table_name, field_a, field_b, sum(n)::BIGINT AS pair_count, count(DISTINCT text_a) AS values_a,
            count(DISTINCT text_b) AS values_b, greatest(sum(share) - 1, 0) AS phi_squared
        FROM (
            SELECT *, n * n / sum(n) OVER (PARTITION BY table_name, field_a, field_b, text_a)
                / sum(n) OVER (PARTITION BY table_name, field_a, field_b, text_b) AS share
            FROM observed)
        GROUP BY ALL)
    SELECT table_name, field_a, field_b, coalesce(pair_count, 0) AS pair_count, coalesce(values_a, 0) AS values_a,
        coalesce(values_b, 0) AS values_b,
        round(sqrt(phi_squared / nullif(least(measured.values_a, measured.values_b) - 1, 0)), 6) AS cramers_v
    FROM (
        SELECT table_name, a.field AS field_a, b.field AS field_b
        FROM categories a JOIN categories b USING (table_name) WHERE a.field < b.field)
    LEFT JOIN measured USING (table_name, field_a, field_b)"""
