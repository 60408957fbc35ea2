from random import Random

import numpy as np
import pyarrow as pa
import pytest

from colcensus.llm import jobs, jobs_sql
from colcensus.llm.url_filter import RuleIndex, apply_rules, classify_urls, probe
from tests.support import assert_matches_sql, assert_same_rows, plan_of, rows_of, table

RULES_SCHEMA = "host string, path string, verdict string"


def test_handles_edge_case_urls_duplicates_and_column_name_collisions(spark):
    # All URLs are synthetic.
    long_host = "a." * 50_000 + "net"
    long_path = "/es/" + "b" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?q=/en/", "example.com", "", None, "allow"),
        (
            "HTTP://A.EXAMPLE.Com/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("://net/fr/#http://x.com/", "net", "/fr/", "net/fr/", "block"),
        ("http://É.net/es/\n", "É.net", "/es/\n", "net/es/", "block"),
        ("http://x.net\n/es/", "x.net\n", "/es/", None, "allow"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/es/", "block"),
    ] * 2
    pages_df = table(
        spark, "url string, host int, Verdict int", [(case[0], 1, 2) for case in cases]
    )
    index = RuleIndex.build(table(spark, RULES_SCHEMA, jobs.URL_RULES))
    classified_df = classify_urls(pages_df, index)
    assert_same_rows(rows_of(classified_df), cases)
    assert "Exchange" not in plan_of(classified_df)
    assert classify_urls(pages_df.limit(0), index).isEmpty()

    rules_df = table(spark, RULES_SCHEMA, jobs.URL_RULES)
    joined_df = apply_rules(pages_df, rules_df, max_bytes=0)
    assert_same_rows(rows_of(joined_df), cases)
    assert joined_df.dtypes == classified_df.dtypes
    assert apply_rules(pages_df.limit(0), rules_df, max_bytes=0).isEmpty()
    assert "Exchange" not in plan_of(apply_rules(pages_df, rules_df))


def test_multi_file_index_and_salted_join_match_brute_force(spark, cramped):
    rng = Random(0)

    def generate_host_and_path():
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, 4))),
            "/ab/é"[: rng.randint(0, 5)],
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(500)):
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                f"x://{host}{path}",
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    index = RuleIndex.build(
        table(spark, RULES_SCHEMA, [*rules, (None, "/", "allow")]), rules_per_file=10
    )
    pages_df = table(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(rows_of(classify_urls(pages_df, index, default="block")), expected)
    assert_same_rows(
        rows_of(
            apply_rules(
                pages_df,
                table(spark, RULES_SCHEMA, rules),
                default="block",
                max_bytes=0,
            )
        ),
        expected,
    )


def test_probe_resolves_hash_collisions_by_key():
    entries = pa.record_batch(
        {"digest": [1, 5, 5, 5, 9], "key": list("abcde"), "code": [1, 2, 3, 1, 2]}
    )
    assert probe(
        entries, np.array([5, 5, 5, 10, 0]), pa.array(list("cdxea"))
    ).tolist() == [3, 1, 0, 0, 0]


def test_accepts_empty_rule_set_and_rejects_invalid_rules(spark):
    pages_df = table(spark, "url string", [("x://a/b",)])
    empty_index = RuleIndex.build(table(spark, RULES_SCHEMA, []))
    assert rows_of(classify_urls(pages_df, empty_index)) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]
    with pytest.raises(ValueError, match="2 rules"):
        RuleIndex.build(
            table(spark, RULES_SCHEMA, [("a", "/", None), ("a", "b", "block")])
        )
    with pytest.raises(ValueError, match="1 rules"):
        apply_rules(
            pages_df, table(spark, RULES_SCHEMA, [("a", "\n", "block")]), max_bytes=0
        )


def test_rejects_index_exceeding_max_bytes(spark):
    rules_df = spark.range(1000).selectExpr(
        "concat(id, '.example') AS host", "'/' AS path", "'block' AS verdict"
    )
    with pytest.raises(ValueError, match="max_bytes is 10000"):
        RuleIndex.build(rules_df, max_bytes=10_000)


def test_job_matches_reference_sql(spark, duck, data_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, data_dir).toArrow(), duck, jobs_sql.URL_VERDICTS
    )
