import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from colcensus import ColumnSet
from colcensus.jobs import discovery
from colcensus.operators.dependencies import find_functional_dependencies
from colcensus.operators.keys import find_minimal_unique_keys
from colcensus.operators.overlap import compute_column_overlap, find_value_domains
from tests.support import assert_same_rows, rows_of, settings, table


def generate_random_rows(seed, size):
    rng = random.Random(seed)
    rows = [
        [
            rng.choice([None, *range(cardinality)])
            for cardinality in (1, 2, 4, 8, 30, 90)
        ]
        for _ in range(size)
    ]
    return [
        (*row, None if row[3] is None else "x" * (row[3] // 2))
        for row in rows + rows[:5]
    ]


COLUMN_NAMES = ["a", "B", "c", "d", "e", "f", "half_d"]
SCHEMA = "a int, B int, c int, d int, e int, f int, half_d string"


def reference_candidate_keys(names, rows):
    rows, keys = set(rows), []
    for size in range(1, len(names) + 1):
        for key in combinations(range(len(names)), size):
            if not any(set(minimal_key) <= set(key) for minimal_key in keys):
                if len({tuple(row[i] for i in key) for row in rows}) == len(rows):
                    keys.append(key)
    for key in keys:
        null_key_count = sum(any(row[i] is None for i in key) for row in rows)
        yield ",".join(sorted(names[i] for i in key)), len(key), len(
            rows
        ), null_key_count


@pytest.mark.parametrize("size, batch_rows", [(0, 100), (1, 100), (60, 100), (60, 1)])
def test_minimal_keys_with_and_without_hints(spark, size, batch_rows):
    rows = generate_random_rows(size, size)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_same_rows(
            rows_of(find_minimal_unique_keys(table(spark, SCHEMA, rows))),
            reference_candidate_keys(COLUMN_NAMES, rows),
        )


def test_minimal_keys_deduplicate_rows_differing_only_by_signed_zero(spark):
    df = table(
        spark, "id int, x double", [(1, 0.0), (1, -0.0), (2, math.nan), (3, math.nan)]
    ).coalesce(1)
    assert rows_of(find_minimal_unique_keys(df)) == [("id", 1, 3, 0)]


def test_minimal_keys_on_sample_salaries(spark, duck, data_dir):
    salaries = duck.table("salaries")
    expected = reference_candidate_keys(salaries.columns, salaries.fetchall())
    assert_same_rows(rows_of(discovery.minimal_unique_keys(spark, data_dir)), expected)


@pytest.mark.usefixtures("any_capacity")
def test_functional_dependencies_match_reference(spark):
    rows = generate_random_rows(5, 120)
    expected = []
    for (i, determinant), (j, dependent) in permutations(enumerate(COLUMN_NAMES), 2):
        groups = defaultdict(Counter)
        for row in rows:
            groups[row[i]][row[j]] += 1
        violation_counts = [
            group.total() - max(group.values()) for group in groups.values()
        ]
        conflicts = sum(map(bool, violation_counts))
        expected.append(
            (
                "t",
                determinant,
                dependent,
                len(groups),
                conflicts,
                sum(violation_counts),
                conflicts == 0,
            )
        )
        expected.append(("vacant", determinant, dependent, 0, 0, 0, True))
    columns = ColumnSet.of(
        {"t": table(spark, SCHEMA, rows), "vacant": table(spark, SCHEMA, [])}
    )
    assert_same_rows(rows_of(find_functional_dependencies(columns)), expected)


def test_overlap_matches_integers_only_to_canonical_strings(spark):
    members = table(spark, "id bigint, twin bigint", [(7, 7), (8, 7)])
    tills = table(spark, "ref string", zip(["7", "7", "007", "8 ", "", None]))
    assert_same_rows(
        rows_of(
            compute_column_overlap(ColumnSet.of({"members": members, "tills": tills}))
        ),
        [
            ("members", "id", "tills", "ref", 2, 3, 1, 0.5, False),
            ("members", "twin", "tills", "ref", 1, 3, 1, 1.0, False),
            ("tills", "ref", "members", "id", 3, 2, 1, 1 / 3, True),
            ("tills", "ref", "members", "twin", 3, 1, 1, 1 / 3, False),
        ],
    )


def test_transitively_overlapping_columns_form_one_domain(spark):
    offsets = random.Random(1).sample(range(70), 70)
    overlapping_exprs = [f"id + {offset} AS link_{offset:02d}" for offset in offsets]
    df = spark.range(3).selectExpr(
        *overlapping_exprs, "id + 500 AS alone", "string(NULL) AS unfilled"
    )
    expected = [
        (f"t.link_{offset:02d}", "t.link_00", 70, 1 if offset in (0, 69) else 2)
        for offset in offsets
    ]
    expected += [("t.alone", "t.alone", 1, 0), ("t.unfilled", "t.unfilled", 1, 0)]
    assert_same_rows(rows_of(find_value_domains(ColumnSet.of({"t": df}))), expected)
