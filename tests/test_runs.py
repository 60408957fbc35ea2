"""Test runs that publish tables: interruption, resumption, idempotency and the CLI."""

import json
from datetime import date, datetime

import pytest

from colcensus import (
    ColumnSet,
    FrameSource,
    ProfileOptions,
    Selection,
    profile_tables,
    resume_profile,
    run_first_stage,
    run_profile,
)
from colcensus.cli import EXIT_CHECK_FAILED, EXIT_REFUSED, main
from colcensus.jobs import quality_sql
from colcensus.plans.monitoring import record_batch, refresh_monthly_profile
from colcensus.plans.running_profile import RunningProfile
from tests.support import (
    StoreThatStops,
    assert_matches_sql,
    assert_same_rows,
    by_field,
    rows_of,
    table,
)

SCHEMA = "id int, price string, note string, at timestamp_ntz"
ROWS = [
    (1, "9", "a", datetime(2023, 12, 31, 23, 59, 59)),
    (2, "10.5", None, datetime(2024, 1, 1)),
    (2, "-3", "", datetime(2024, 1, 31, 12)),
    (4, "9", "é" * 300, datetime(2024, 2, 1)),
]


@pytest.fixture
def sales(spark):
    return table(spark, SCHEMA, ROWS)


def test_rejects_unknown_write_mode_before_reading_source(store):
    with pytest.raises(ValueError, match="write mode"):
        run_profile(FrameSource({}), Selection("s"), store(), mode="view")


def test_resumed_run_matches_uninterrupted_run_and_reads_only_typed_columns(
    sales, store
):
    stage, target = store("stage"), store()
    run_first_stage(FrameSource({"other": sales}), Selection("s"), stage)
    run_first_stage(FrameSource({"sales": sales}), Selection("s"), stage)
    assert not target.exists()

    resumed = resume_profile(
        FrameSource({"sales": sales.drop("note")}), stage, target, mode="append"
    )
    assert rows_of(resumed) == rows_of(profile_tables({"sales": sales}, "s"))

    published_paths = target.paths()
    for mode in ("append", "incremental", "table"):
        resume_profile(FrameSource({}), stage, target, mode=mode)
    assert target.paths() == published_paths


def test_new_stage_is_published_even_if_identical_to_previous(spark, store):
    for max_value in (139, 999):
        source = FrameSource(
            {"t": table(spark, "v int", zip([*range(100, 139), max_value]))}
        )
        run_first_stage(source, Selection("s"), store("stage"))
        assert by_field(
            resume_profile(source, store("stage"), store()), "numeric_max"
        ) == {"v": (max_value,)}


def test_resume_uses_staged_options_and_appends_idempotently(spark, sales, store):
    options = ProfileOptions(
        inference="lenient", precision=1, exact_statistics=True, version="7"
    )
    source = FrameSource({"sales": sales.selectExpr("price", "date(at) AS day")})
    run_first_stage(source, Selection("s"), store("stage"), options=options)
    with pytest.raises(ValueError, match="other options"):
        resume_profile(source, store("stage"), store(), options=ProfileOptions())
    with pytest.raises(RuntimeError, match="stopped"):
        resume_profile(
            source, store("stage"), StoreThatStops(spark, store().path), mode="append"
        )
    resumed = resume_profile(source, store("stage"), store(), mode="append")
    expected = [("7", "day", None, datetime(2023, 12, 31)), ("7", "price", "6.4", None)]
    assert (
        rows_of(resumed.select("ver", "field", "numeric_mean", "timestamp_min"))
        == expected
    )
    with pytest.raises(ValueError, match="either exact statistics or doubles"):
        run_profile(source, Selection("s"), store())


def test_monthly_refresh_overwrites_only_target_month(spark, sales, store):
    def get_row_counts(monthly_df):
        return dict(
            rows_of(monthly_df.where("field = 'id'").select("month_start", "rec_count"))
        )

    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert get_row_counts(refresh_monthly_profile("sales", sales, "at", store())) == {
        december: 1,
        january: 2,
        february: 1,
    }
    doubled_df = refresh_monthly_profile(
        "sales", table(spark, SCHEMA, ROWS * 2), "at", store(), month=january
    )
    assert get_row_counts(doubled_df) == {december: 1, january: 4, february: 1}
    cleared_df = refresh_monthly_profile(
        "sales", table(spark, SCHEMA, []), "at", store(), month=december
    )
    assert get_row_counts(cleared_df) == {january: 4, february: 1}


def test_record_batch_is_idempotent(spark, sales, store, tmp_path):
    first_batch, second_batch = (
        ColumnSet.of({"sales": table(spark, SCHEMA, rows)})
        for rows in (ROWS[:2], ROWS[2:])
    )

    def reload_profile():
        return RunningProfile(spark, f"{tmp_path}/summary")

    record_batch(reload_profile(), "first", first_batch, store())
    assert reload_profile().add("second", second_batch)
    record_batch(reload_profile(), "second", second_batch, store())
    record_batch(reload_profile(), "first", first_batch, store())

    history = (
        store()
        .read()
        .where("field = 'id'")
        .select("batch", "rec_count", "cardinality", "numeric_mean")
    )
    assert_same_rows(rows_of(history), [("first", 2, 2, 1.5), ("second", 4, 3, 2.25)])
    assert_same_rows(
        rows_of(reload_profile().profile(second_batch, "s")),
        rows_of(profile_tables({"sales": sales}, "s")),
    )


@pytest.mark.usefixtures("any_capacity")
def test_small_batches_do_not_rewrite_large_summary(spark, store):
    batches = [
        [*range(20_000), 7, 7, 8],
        [8, 9, 9],
        [8, 8, -1],
        [9, 9, 9],
        [-1, 5],
        [5, 5, 7],
    ]
    for batch_id, values in enumerate(batches):
        columns = ColumnSet.of({"t": table(spark, "v int", zip(values))})
        RunningProfile(spark, store().path).add(str(batch_id), columns)
    assert "version-0000000001" in store().paths()[0] and len(store().paths()) == 3
    full_df = table(
        spark, "v int", [(value,) for values in batches for value in values]
    )
    actual = RunningProfile(spark, store().path).profile(columns, "s")
    assert_same_rows(rows_of(actual), rows_of(profile_tables({"t": full_df}, "s")))
    with pytest.raises(ValueError, match="other options"):
        RunningProfile(spark, store().path, ProfileOptions(inference="lenient"))


def test_check_command_runs_configured_tests(spark, sales, tmp_path, store):
    def run_checks(*tests):
        entries = [
            {"test": name, "schema": "shop", "table": "sales", "columns": columns}
            for name, columns in tests
        ]
        (tmp_path / "tests.json").write_text(json.dumps({"tests": entries}))
        path_args = [
            "--source",
            f"{tmp_path}/lake",
            "--target",
            store().path,
            "--violations",
            store("violations").path,
        ]
        return main(["check", "--tests", f"{tmp_path}/tests.json", *path_args])

    sales.write.parquet(f"{tmp_path}/lake/shop/sales")
    assert (
        run_checks(
            ("unique", ["note", "at"]),
            ("not_null", ["id"]),
            ("unique_combination", ["id", "price"]),
        )
        == 0
    )
    assert run_checks(("unique", ["absent"]), ("not_null", ["id"])) == EXIT_CHECK_FAILED
    assert by_field(store().read(), "status", "violations") == {
        "absent": ("error", None),
        "id": ("pass", 0),
    }
    assert (
        run_checks(("unique", ["price"]), ("not_null", ["note"])) == EXIT_CHECK_FAILED
    )
    assert by_field(store("violations").read(), "value_texts", "freq") == {
        "price": ('["9"]', 2),
        "note": ('["2"]', 1),
    }
    for malformed in [
        ("uniq", ["id"]),
        ("unique", "id"),
        ("unique", []),
        ("unique", [1]),
    ]:
        assert run_checks(malformed) == EXIT_REFUSED


def test_refresh_skips_unchanged_tables_and_retries_failed_tables(
    spark, tmp_path, store
):
    def run_refresh(version):
        path_args = [
            "--source",
            str(tmp_path),
            "--target",
            store().path,
            "--log",
            store("log").path,
        ]
        exit_code = main(
            ["refresh", *path_args, "--table-schema", "shop", "--version", version]
        )
        return exit_code, dict(
            rows_of(
                store("log")
                .read()
                .where(f"ver = {version}")
                .select("table_name", "outcome")
            )
        )

    spark.range(3).write.parquet(f"{tmp_path}/shop/steady")
    (tmp_path / "shop/late").mkdir()
    assert run_refresh("1") == (EXIT_CHECK_FAILED, {"steady": "new", "late": "failed"})
    spark.range(2).write.parquet(f"{tmp_path}/shop/late", mode="append")
    assert run_refresh("2") == (0, {"steady": "unchanged", "late": "new"})
    published_paths = store().paths()
    assert run_refresh("3") == (0, {"steady": "unchanged", "late": "unchanged"})
    assert store().paths() == published_paths
    stored_df = store().read().select("table_name", "ver", "rec_count")
    assert_same_rows(rows_of(stored_df), [("steady", "1", 3), ("late", "2", 2)])


def test_cli_end_to_end(spark, sales, tmp_path, store, capsys):
    sales.write.parquet(f"{tmp_path}/lake/shop/sales")
    source_args = ["--source", f"{tmp_path}/lake"]
    target_args = ["--target", store().path]
    profile_args = ["profile", *source_args, *target_args, "--table-schema", "shop"]

    option_args = ["--max-modes", "1", "--precision", "1", "--version", "7"]
    assert main([*profile_args, "--table-columns", "id,price", *option_args]) == 0
    assert by_field(store().read(), "ver", "modes", "numeric_mean") == {
        "id": ("7", "2", 2.3),
        "price": ("7", "9", 6.4),
    }
    assert main(["show", *target_args, "--tables"]) == 0
    assert "sales" in capsys.readouterr().out

    stage_args = ["--stage", store("stage").path]
    assert main(["stage", *source_args, *stage_args, "--table-schema", "shop"]) == 0
    assert (
        main(["resume", *source_args, *stage_args, *target_args, "--mode", "append"])
        == 0
    )
    assert main(["test", *target_args]) == EXIT_CHECK_FAILED
    assert main([*profile_args, "--table-name", "absent"]) == EXIT_REFUSED
    assert main(["test", "--target", store("absent").path]) == EXIT_REFUSED


def test_cli_lists_and_runs_jobs(spark, duck, data_dir, tmp_path, store, capsys):
    assert main(["jobs"]) == 0
    assert (
        "check_unique_combination    Test that an employee" in capsys.readouterr().out
    )
    assert (
        main(
            [
                "job",
                "check_unique_combination",
                "--data",
                data_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == EXIT_CHECK_FAILED
    )
    assert_matches_sql(
        store("result").read().toArrow(), duck, quality_sql.DUPLICATE_PAY_PERIODS
    )
    assert store("verdicts").read().count() == 1
