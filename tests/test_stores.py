import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from colcensus import FolderStore
from colcensus.filesystem import OwnedDirectory
from colcensus.workspace import materialize, scratch_scope, get_shared_dir
from tests.support import assert_same_rows, rows_of, table

SCHEMA = "key string, value string"


def test_small_upserts_and_restarts_do_not_rewrite_base_data(spark, store):
    store().replace(spark.range(50_000).selectExpr("id", "0 AS batch"))
    (base_path,) = store().paths()
    for batch in range(1, 11):
        store().upsert(
            spark.range(batch, batch + 2, numPartitions=1).selectExpr(
                "id", f"{batch} AS batch"
            ),
            ["id"],
        )
        assert store().paths()[0] == base_path and len(store().paths()) <= 4
    assert store().read().count() == 50_000
    assert_same_rows(
        rows_of(store().read().where("batch > 0")),
        [(key, min(key, 10)) for key in range(1, 12)],
    )
    assert spark.read.parquet(*store().superseded()).count() < 50


def test_folder_store_retention_deletes_only_its_own_versions(spark, tmp_path):
    FolderStore(spark, str(tmp_path)).replace(spark.range(1))
    (tmp_path / "notes.txt").touch()
    store_with_retention = FolderStore(spark, str(tmp_path), keep=2)
    for row_count in (2, 3, 4):
        store_with_retention.replace(spark.range(row_count))
    assert store_with_retention.read().count() == 4
    assert [
        int(path.name.split("-")[1]) for path in sorted(tmp_path.glob("version-*"))
    ] == [1, 3, 4]
    assert (tmp_path / "notes.txt").exists()


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, str(tmp_path))


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_shared_dir(spark)).path
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 2


def test_local_mode_sets_checkpoint_dir_only_when_unset():
    calls = []
    sc = SimpleNamespace(
        master="local",
        setCheckpointDir=calls.append,
        getCheckpointDir=lambda: "".join(calls),
    )
    assert (
        get_shared_dir(
            SimpleNamespace(conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=sc)
        )
        == "/shared"
    )
    assert not calls
    assert [get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))] == calls


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
