from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from colcensus import FolderStore
from colcensus.operators.frames import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from colcensus.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Task, file and checksum overhead dominates the runtime on small tables.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # On small inputs the optimizing JIT compiler (C2) costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory. ``TEST_TABLES`` selects the subdirectory of ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        yield connection


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path):
    """Return a factory for named result stores in the test's temporary directory."""
    return lambda name="result": FolderStore(spark, str(tmp_path / name))


@pytest.fixture
def passes(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Counter[str]:
    """Count the queries that scan each Parquet directory."""
    scan_counts: Counter[str] = Counter()

    def patch_action(cls: type, method_name: str) -> None:
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            scan_counts.update(
                {
                    os.path.dirname(unquote(urlparse(file).path))
                    for file in df.inputFiles()
                }
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    dataframe_cls = type(spark.range(0))
    for cls, method_name in [
        (dataframe_cls, "collect"),
        (dataframe_cls, "toArrow"),
        (DataFrameWriter, "parquet"),
    ]:
        patch_action(cls, method_name)
    return scan_counts


@pytest.fixture(params=["roomy", "cramped"])
def any_capacity(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default limits, then with low limits that force the large-data code paths."""
    with settings(
        spark,
        (
            {ROWS_PER_TASK_KEY: "5", BROADCAST_BYTES_KEY: "0"}
            if request.param == "cramped"
            else {}
        ),
    ):
        yield
