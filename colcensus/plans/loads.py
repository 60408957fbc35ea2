"""Load valid rows and quarantine invalid ones so that no row is lost."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from colcensus.functions import named
from colcensus.functions.names import quoted
from colcensus.operators.columns import ColumnSet
from colcensus.operators.frames import create_local_table, lookup_join
from colcensus.operators.inference import (
    InferredType,
    convert_columns,
    infer_types,
    get_mismatched_columns,
)
from colcensus.session import session_settings
from colcensus.sinks import Store
from colcensus.workspace import materialize, create_scratch_dir, scratch_scope

log = logging.getLogger(__name__)

_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def run_validated_load(
    source_df: DataFrame,
    target: Store,
    quarantine: Store,
    *,
    key: Sequence[str],
    required: Sequence[str] = (),
) -> None:
    """Overwrite ``target`` with the valid rows and ``quarantine`` with the invalid rows.

    A row fails ``not_null`` if a ``required`` column is null, and ``unique`` if another row has the
    same ``key``; all rows with that key fail. Quarantined rows list their failures in ``failed_checks``.
    Only the keys are shuffled, unless there are too many duplicate keys to broadcast. The source is
    validated once and staged in files partitioned by destination; neither table is modified until
    staging succeeds.
    """
    if not key:
        raise ValueError("the key needs at least one column")
    has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in required) or "false"
    failed_checks = expr(
        f"concat_ws(',', if({has_null}, 'not_null', NULL), if(_repeated, 'unique', NULL))"
    )
    with scratch_scope():
        keys_df = source_df.groupBy(*map(quoted, key)).agg(
            *named(_repeated="count(1) > 1")
        )
        checked_df = lookup_join(
            source_df, materialize(keys_df.where("_repeated")), key
        )
        checked_df = checked_df.withColumn("failed_checks", failed_checks).drop(
            "_repeated"
        )
        staged_df = checked_df.selectExpr("*", "failed_checks = '' AS _passed")
        staging_path = f"{create_scratch_dir(source_df.sparkSession)}/rows"
        with session_settings(source_df.sparkSession, _CONCURRENT_WRITER_CONF):
            staged_df.write.partitionBy("_passed").parquet(staging_path)
        staged_df = source_df.sparkSession.read.schema(staged_df.schema).parquet(
            staging_path
        )
        quarantine.replace(staged_df.where("NOT _passed").drop("_passed"))
        target.replace(staged_df.where("_passed").drop("_passed", "failed_checks"))


def run_typed_load(
    source_df: DataFrame, target: Store, quarantine: Store, *, min_share: float = 0.95
) -> DataFrame:
    """Load an all-string DataFrame using inferred column types and return a per-column report.

    Rows with values that do not match the inferred type go to ``quarantine`` unchanged, with the
    mismatched columns listed in ``bad_columns``. The report is computed from the two written tables.
    To avoid precision loss, numeric columns that need more than 38 digits are loaded as strings
    and a warning is logged.
    """
    types = infer_types(source_df, min_share)
    for name, inferred_type in types.items():
        if inferred_type == InferredType("numeric", "string"):
            log.warning(
                "no decimal type holds all numbers of %s, so they are loaded as plain text",
                name,
            )
    checked_df = source_df.withColumn("bad_columns", get_mismatched_columns(types))
    quarantine.replace(checked_df.where("size(bad_columns) > 0"))
    target.replace(
        convert_columns(
            checked_df.where("size(bad_columns) = 0").drop("bad_columns"), types
        )
    )
    return _build_typed_load_report(types, target.read(), quarantine.read())


def _build_typed_load_report(
    types: Mapping[str, InferredType], loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    columns = ColumnSet.of({"loaded": loaded_df}, {"loaded": list(types)})
    is_converted = columns.where(
        lambda column: types[column.name].kind != "other"
    ).includes_row
    parsed_columns = {
        "num": when(is_converted, columns.number),
        "ts": when(is_converted, columns.timestamp()),
    }
    column_stats = (
        columns.cells()
        .withColumns({"present": columns.present, **parsed_columns})
        .groupBy("column_id")
        .agg(
            *named(
                loaded_rows="count(1)",
                loaded_values="count_if(present)",
                numeric_min="min(num)",
                numeric_max="max(num)",
                timestamp_min="min(ts)",
                timestamp_max="max(ts)",
            )
        )
    )
    types_df = create_local_table(
        loaded_df.sparkSession,
        [(name, t.kind) for name, t in types.items()],
        "field string, kind string",
    )
    invalid_counts = (
        rejected_df.selectExpr("explode(bad_columns) AS field")
        .groupBy("field")
        .agg(*named(bad_values="count(1)"))
    )
    report = types_df.join(invalid_counts, "field", "left").join(
        columns.label(column_stats), "field", "left"
    )
    return report.fillna(0, ["bad_values", "loaded_rows", "loaded_values"]).drop(
        "column_id", "table_name"
    )
