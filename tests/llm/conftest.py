from __future__ import annotations

from collections.abc import Iterator

import pytest

from colcensus.llm.neighbours import SHARD_VALUES
from colcensus.llm.sieve import BUCKET_TEXT_BYTES
from colcensus.operators.frames import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use just enough shuffle partitions to split inputs, since each task starts a Python worker and writes a file."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def cramped(spark) -> Iterator[None]:
    """Lower the size limits so that small inputs are split, salted and shuffled like large ones."""
    limits = {
        BUCKET_TEXT_BYTES: "3000",
        SHARD_VALUES: "20000",
        ROWS_PER_TASK_KEY: "20",
        BROADCAST_BYTES_KEY: "0",
    }
    with settings(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
