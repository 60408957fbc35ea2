"""An exact profile that is updated incrementally, without reprocessing previous batches."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from colcensus.functions import named
from colcensus.operators.columns import ColumnSet
from colcensus.operators.figures import ColumnStatistics, subtotals_of
from colcensus.operators.frames import bloom_prefilter
from colcensus.operators.lists import list_entries
from colcensus.operators.parallelism import scale_shuffle_partitions
from colcensus.operators.profile import profile_from_summary
from colcensus.operators.summary import SIZE_FIELDS, stored_summary, value_summary
from colcensus.options import ProfileOptions
from colcensus.session import alongside
from colcensus.sinks import FolderStore
from colcensus.workspace import scratch_scope

log = logging.getLogger(__name__)

_NUMERIC_STATISTICS = ["numeric_mean", "numeric_std_dev", "numeric_median"]
RUNNING_STATISTICS = ["table_name", "field", *SIZE_FIELDS, *_NUMERIC_STATISTICS]

_VALUE_KEY = ["table_name", "field", "text", "byte_length", "num", "ts"]
_SUMMARY_OPTIONS = ("max_char_length", "inference", "collation")


class RunningProfile:
    """The persisted value summary of all batches processed so far.

    Exact cardinalities and quartiles require every distinct value, so the summary grows with cardinality
    rather than row count. Each batch appends a layer containing only its own values, with their prior counts
    in ``earlier``. All statistics are computed directly from the layers, so stored values are scanned
    but neither shuffled nor rewritten, except when layers of the same size are compacted. Subtotals and
    list entries are cached per layer, so previous layers are not re-aggregated.

    A layer and its batch name are committed atomically, so resubmitting a batch is idempotent.
    If only recent batches can be replayed, set ``remembered`` to the number of batch names to retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: ProfileOptions = ProfileOptions(),
        remembered: int | None = None,
    ) -> None:
        self._store = FolderStore(spark, path, keep=1)
        self._options = options
        self._remembered = remembered
        self._shape = {name: getattr(options, name) for name in _SUMMARY_OPTIONS}
        if (
            stored_options := self._store.notes().get("options", self._shape)
        ) != self._shape:
            raise ValueError(
                f"the summary at {path} was made with other options: {stored_options}"
            )

    def add(self, batch_name: str, batch: ColumnSet) -> bool:
        """Add a batch to the summary. Return False without making changes if it was already added."""
        processed_batches = self._store.notes().get("batches", [])
        if batch_name in processed_batches:
            log.info("batch %s is already in the summary", batch_name)
            return False
        metadata = {
            "options": self._shape,
            "batches": [batch_name, *processed_batches][: self._remembered],
        }
        history = [self._values()] if processed_batches else []
        with scratch_scope(), scale_shuffle_partitions(
            batch.spark, [*batch.frames, *history]
        ):
            summarize = stored_summary if history else value_summary
            layer = batch.label(summarize(batch, self._options)).drop("column_id")
            if history:
                prior_counts = bloom_prefilter(*history, layer, _VALUE_KEY).selectExpr(
                    *_VALUE_KEY, "0L AS freq", "freq AS earlier"
                )
                merged_counts = (
                    layer.unionByName(prior_counts)
                    .groupBy(*_VALUE_KEY)
                    .agg(*named(freq="sum(freq)", earlier="sum(earlier)"))
                )
                layer = merged_counts.where("freq > 0")
            self._store.append(layer, metadata, combine=_merge_value_counts)
        return True

    def latest_batch(self) -> str | None:
        return next(iter(self._store.notes().get("batches", [])), None)

    def profile(self, columns: ColumnSet, table_schema: str) -> DataFrame:
        """Compute the full profile of ``columns`` across all processed batches, using only the summary."""
        options = self._options
        build_list_entries = partial(list_entries, options=options)
        with alongside(
            columns.spark,
            lambda: self._per_layer(
                "lists", columns, build_list_entries, options.max_modes
            ),
        ) as entries_future:
            subtotals = self._per_layer("subtotals", columns, subtotals_of)
        return profile_from_summary(
            self._summary(columns),
            columns,
            table_schema,
            options,
            entries_future.result(),
            subtotals,
        )

    def statistics(self, columns: ColumnSet) -> DataFrame:
        """Return running counts and lengths and, for numeric types, the unrounded mean, standard deviation and median."""
        lenient_options = replace(
            self._options, inference="lenient", exact_statistics=False
        )
        numeric_columns = columns.numbers()

        def mask_non_numeric(summary: DataFrame) -> DataFrame:
            return summary.withColumn(
                "num", when(numeric_columns.includes_row, col("num"))
            )

        subtotals = self._per_layer(
            "subtotals",
            columns,
            lambda layer: subtotals_of(mask_non_numeric(layer)),
            numeric_columns.ids,
        )
        summary = mask_non_numeric(self._summary(columns))
        column_stats = ColumnStatistics(
            summary, columns, lenient_options, unrounded=True, subtotals=subtotals
        )
        return column_stats.with_quartiles().select(*RUNNING_STATISTICS)

    def _summary(self, columns: ColumnSet) -> DataFrame:
        return _attach_column_ids(self._values(), columns)

    def _values(self) -> DataFrame:
        """Read all layers in a single scan, since they share the same schema."""
        return self._store.spark.read.schema(self._store.read().schema).parquet(
            *self._store.paths()
        )

    def _per_layer(
        self,
        name: str,
        columns: ColumnSet,
        transform: Callable[[DataFrame], DataFrame],
        extra_key: object = None,
    ) -> DataFrame:
        """Apply ``transform`` to each layer's summary of ``columns``, caching by ``name``, ``columns`` and ``extra_key``."""

        def transform_layer(layer: DataFrame) -> DataFrame:
            return transform(_attach_column_ids(layer, columns))

        cache_key = hashlib.sha256(
            json.dumps([columns.ids, columns.names, extra_key]).encode()
        ).hexdigest()[:16]
        return self._store.per_layer(f"{name}-{cache_key}", transform_layer)


def _attach_column_ids(value_counts: DataFrame, columns: ColumnSet) -> DataFrame:
    return value_counts.join(broadcast(columns.labels), ["table_name", "field"]).drop(
        "table_name", "field"
    )


def _merge_value_counts(layers: DataFrame) -> DataFrame:
    return layers.groupBy(*_VALUE_KEY).agg(
        *named(freq="sum(freq)", earlier="min(earlier)")
    )
