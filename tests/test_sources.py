import gzip
import uuid

import pytest

from colcensus import CatalogSource, FrameSource, ParquetSource, Selection
from colcensus.plans.profile_run import (
    run_catalog_profile,
    run_delimited_profile,
    run_evolving_profile,
)
from colcensus.sources.delimited import CSV_DIALECT, read_delimited
from tests.support import assert_same_rows, by_field, rows_of, settings, table


@pytest.fixture
def shop(spark):
    return FrameSource(
        {
            "t": table(spark, "a int, `b.c` int", [(1, 2)]),
            "u": table(spark, "a int, d int", [(3, 4)]),
        }
    )


def get_selected_columns(selection, source):
    return {name: df.columns for name, df in selection.open(source).items()}


def test_selection_accepts_column_list_or_comma_separated_string(shop):
    assert get_selected_columns(Selection("s"), shop) == {
        "t": ["a", "b.c"],
        "u": ["a", "d"],
    }
    assert get_selected_columns(Selection("s", "u"), shop) == {"u": ["a", "d"]}
    for columns in (["b.c", "other"], "b.c, other", "'b.c','other'"):
        assert get_selected_columns(Selection("s", table_columns=columns), shop) == {
            "t": ["b.c"]
        }


def test_empty_or_unmatched_selection_raises(shop):
    with pytest.raises(ValueError, match="required"):
        Selection("")
    for table_name, columns in [("T", ""), ("%", ""), ("", "A"), ("t", "d")]:
        with pytest.raises(LookupError):
            Selection("s", table_name, columns).open(shop)


def test_parquet_source_discovers_tables_and_reads_only_selected(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/shop/folder")
    # Synthetic test data: an invalid Parquet file that would fail if read.
    (tmp_path / "shop/broken.parquet").write_text("not Parquet")
    (tmp_path / "shop/notes.txt").touch()
    (tmp_path / "shop/_temporary").mkdir()
    source = ParquetSource(spark, str(tmp_path))
    assert source.table_names("shop") == ["broken", "folder"]
    assert source.table_names("other") == []
    assert get_selected_columns(Selection("shop", "folder"), source) == {
        "folder": ["id"]
    }


def test_catalog_source_discovers_tables_and_excludes_temp_views(spark):
    spark.sql("CREATE DATABASE listed")
    spark.range(2).write.saveAsTable("listed.numbers")
    spark.range(1).createOrReplaceTempView("passing_view")
    for database in ("listed", "spark_catalog.listed"):
        assert get_selected_columns(Selection(database), CatalogSource(spark)) == {
            "numbers": ["id"]
        }
    assert CatalogSource(spark).table_names("absent") == []


def test_catalog_profile_uses_listed_columns_and_reports_stale_entries(
    spark, shop, store
):
    entries = [
        ("s", "t", "a"),
        ("s", "t", "dropped"),
        ("s", "gone", "a"),
        ("S", "u", "a"),
        ("s", "t", "a"),
    ]
    catalog_df = table(
        spark, "table_schema string, table_name string, column_name string", entries
    )
    profile_df = run_catalog_profile(
        shop, catalog_df, Selection("s"), store(), store("stale")
    )
    assert rows_of(profile_df.select("table_name", "field")) == [("t", "a")]
    assert_same_rows(
        rows_of(store("stale").read()),
        [("s", "t", "dropped", "column"), ("s", "gone", "a", "table")],
    )


def test_empty_catalog_returns_empty_profile(spark, shop, store):
    catalog_df = table(
        spark, "table_schema string, table_name string, column_name string", []
    )
    assert run_catalog_profile(
        shop, catalog_df, Selection("s"), store(), store("stale")
    ).isEmpty()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
    ]
    values += ["\\N", "null", "日本語 😀", "\t", "x" * 100_000]
    df = table(
        spark,
        "id bigint, first string, last string",
        zip(range(len(values)), values, values),
    )
    df.write.options(**CSV_DIALECT).csv(f"{tmp_path}/files")
    parsed = read_delimited(spark, f"{tmp_path}/files", df.schema)
    assert_same_rows(rows_of(parsed.rows), rows_of(df))
    assert parsed.malformed.isEmpty()


def test_read_delimited_accepts_lf_and_crlf_and_preserves_quoted_newlines(
    spark, tmp_path
):
    records = [b"id,name,size", b'1,"a\r\nb",2', b'2,"c\nd",', b"3,,4", b""]
    (tmp_path / "the unix file.csv").write_bytes(b"\n".join(records))
    (tmp_path / "windows.csv").write_bytes(b"\r\n".join(records))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\r\n".join(records)))
    for sql_type, cast in [("int", int), ("string", str)]:
        parsed = read_delimited(
            spark,
            str(tmp_path),
            table(spark, f"id int, name string, size {sql_type}", []).schema,
        )
        assert_same_rows(
            rows_of(parsed.rows),
            [(1, "a\r\nb", cast(2)), (2, "c\nd", None), (3, None, cast(4))] * 3,
        )
        assert parsed.malformed.isEmpty()


def test_large_csv_without_quoted_newlines_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"name,id\r\n" + b"".join(b'"a,b",%d\r\n' % row_id for row_id in range(3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        parsed = read_delimited(
            spark,
            str(tmp_path),
            table(spark, "name string, id int", []).schema,
            splittable=True,
        )
    assert len(parsed.rows.inputFiles()) == 4
    assert_same_rows(rows_of(parsed.rows), [("a,b", row_id) for row_id in range(3000)])


def test_empty_partitioned_table_retains_partition_columns(spark, tmp_path, store):
    table(spark, "id int, year int", []).write.partitionBy("year").parquet(
        f"{tmp_path}/s/t"
    )
    source = ParquetSource(
        spark, str(tmp_path), evolving=True, partition_columns="year int"
    )
    profile_df = run_evolving_profile(source, Selection("s", "t"), store())
    assert by_field(profile_df, "absent_count", "rec_count") == {"year": (0, 0)}


def test_malformed_records_are_quarantined_and_excluded_from_metrics(
    spark, tmp_path, store
):
    # Synthetic test data: records with too few fields, too many fields, and a non-numeric id.
    malformed = ["3", "4,d,extra", "five,e"]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text(
        "\n".join(["id,name", "1,a", *malformed, '2,""', ""])
    )
    parsed = read_delimited(
        spark, f"{tmp_path}/files", table(spark, "id int, name string", []).schema
    )
    profile_df = run_delimited_profile(
        parsed, Selection("s", "t"), store(), store("quarantine")
    )
    assert by_field(profile_df, "rec_count", "fill_count", "malformed_records") == {
        "id": (2, 2, 3),
        "name": (2, 1, 3),
    }
    assert_same_rows(
        rows_of(store("quarantine").read().select("raw_record")), zip(malformed)
    )


def test_schema_evolution_distinguishes_missing_columns_from_nulls(
    spark, tmp_path, store
):
    table_path = f"{tmp_path}/the lake/s/t"
    table(spark, "id int, old int", [(1, 1), (2, None)]).write.parquet(
        f"{table_path}/year=2022"
    )
    table(spark, "id int, new string", [(3, None)]).write.parquet(
        f"{table_path}/year=2022", mode="append"
    )
    table(spark, "id int, new string", [(4, "x"), (5, "y")]).write.parquet(
        f"{table_path}/year=2023"
    )
    source = ParquetSource(spark, f"{tmp_path}/the lake", evolving=True)
    profile_df = run_evolving_profile(source, Selection("s", "t"), store())
    actual = by_field(profile_df, "absent_count", "fill_count")
    assert actual == {"id": (0, 5), "old": (3, 1), "new": (2, 2), "year": (0, 5)}
