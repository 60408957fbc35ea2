"""Profiling pipeline: select columns, profile them in two stages and publish the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from colcensus.operators.checks import find_invalid_profile_keys
from colcensus.operators.columns import ColumnSet
from colcensus.operators.frames import conform_to_schema, create_local_table
from colcensus.operators.profile import (
    compute_first_stage,
    profile_from_summary,
    compute_second_stage,
    compute_second_stage_from_source,
)
from colcensus.operators.summary import stored_summary
from colcensus.options import ProfileOptions
from colcensus.plans.stage import Stage
from colcensus.plans.verdicts import CheckReport, CheckResult, report_results
from colcensus.schema import PROFILE_KEY, has_exact_statistics, get_profile_schema
from colcensus.sinks.store import Store, check_write_mode
from colcensus.sources.catalog import select_catalog_columns, find_stale_entries
from colcensus.sources.delimited import ParsedFolder
from colcensus.sources.parquet import count_rows_missing_column
from colcensus.sources.selection import FrameSource, Selection, Source
from colcensus.workspace import scratch_scope

log = logging.getLogger(__name__)


def run_profile(
    source: Source,
    selection: Selection,
    target: Store,
    *,
    mode: str = "incremental",
    options: ProfileOptions = ProfileOptions(),
    stage: Store | None = None,
) -> DataFrame:
    """Profile the selected columns, write the result to ``target`` and return the full stored profile.

    Each table is scanned once. ``mode`` is ``incremental`` (upsert the rows of the profiled
    columns), ``table`` (full overwrite) or ``append``. If ``stage`` is given, the first stage
    is checkpointed there so that :func:`resume_profile` can finish an interrupted run.
    """
    check_target(target, mode, options)
    columns = ColumnSet.of(selection.open(source))
    log.info("profiling %d columns of schema %s", len(columns), selection.table_schema)
    with scratch_scope():
        summary_df = stored_summary(columns, options)
        if stage is None:
            target.write(
                profile_from_summary(
                    summary_df, columns, selection.table_schema, options
                ),
                mode,
                PROFILE_KEY,
            )
        else:
            first_stage_df, stats = compute_first_stage(
                summary_df, columns, selection.table_schema, options
            )
            checkpoint = Stage.create(stage, first_stage_df, options)
            _publish(
                checkpoint,
                compute_second_stage(checkpoint.rows(), stats, options),
                target,
                mode,
            )
    return read_profile(target)


def run_first_stage(
    source: Source,
    selection: Selection,
    stage: Store,
    *,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Overwrite ``stage`` with the first-stage results for this selection and return them."""
    columns = ColumnSet.of(selection.open(source))
    with scratch_scope():
        first_stage_df, _ = compute_first_stage(
            stored_summary(columns, options), columns, selection.table_schema, options
        )
        return Stage.create(stage, first_stage_df, options).rows().orderBy(*PROFILE_KEY)


def resume_profile(
    source: Source,
    stage: Store,
    target: Store,
    *,
    mode: str = "incremental",
    options: ProfileOptions | None = None,
) -> DataFrame:
    """Resume a run from its first-stage checkpoint. ``options``, if given, must match the original run.

    Only columns flagged as numeric or timestamp are re-read. If the checkpoint has already been
    published to the target, nothing is recomputed or written, so retries are idempotent in every mode.
    """
    checkpoint = Stage.open(stage)
    if options not in (None, checkpoint.options):
        raise ValueError(
            f"the stage was stored with other options: {checkpoint.options}"
        )
    check_target(target, mode, checkpoint.options)
    if checkpoint.is_published(target):
        log.info("the stored stage is already published")
        return read_profile(target)
    staged_tables = (
        checkpoint.rows().select("table_schema", "table_name").distinct().collect()
    )
    tables = {
        name: source.read(table_schema, name) for table_schema, name in staged_tables
    }
    _publish(
        checkpoint,
        compute_second_stage_from_source(checkpoint.rows(), tables, checkpoint.options),
        target,
        mode,
    )
    return read_profile(target)


def _publish(
    checkpoint: Stage, profile_df: DataFrame, target: Store, mode: str
) -> None:
    if mode == "append":
        # Collect the profile (one row per column): recording the pending append rewrites the checkpoint it reads.
        profile_df = profile_df.sparkSession.createDataFrame(
            profile_df.toArrow(), profile_df.schema
        ).coalesce(1)
        checkpoint.note_appending(target)
    target.write(profile_df, mode, PROFILE_KEY)
    checkpoint.note_published(target)


def check_target(target: Store, mode: str, options: ProfileOptions) -> None:
    """Validate the write mode and reject mixing exact statistics with doubles, which would lose precision."""
    check_write_mode(mode)
    if (
        mode != "table"
        and target.exists()
        and has_exact_statistics(target.read().schema) != options.exact_statistics
    ):
        raise ValueError(
            "a profile holds either exact statistics or doubles; use another target or mode 'table'"
        )


def read_profile(store: Store) -> DataFrame:
    """Read a stored profile, conformed to the profile schema and ordered by schema, table and field."""
    stored_df = store.read()
    return conform_to_schema(
        stored_df, get_profile_schema(has_exact_statistics(stored_df.schema))
    ).orderBy(*PROFILE_KEY)


def check_profile_keys(store: Store) -> CheckReport:
    """Check that a stored profile's (schema, table, field) key is unique and non-null."""
    invalid_df = find_invalid_profile_keys(read_profile(store))
    return report_results(
        [
            CheckResult(
                "unique_key", "profile", ",".join(PROFILE_KEY), invalid_df.count()
            )
        ],
        invalid_df,
    )


def run_catalog_profile(
    source: Source,
    catalog_df: DataFrame,
    selection: Selection,
    target: Store,
    stale_report: Store,
    *,
    mode: str = "incremental",
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Profile the columns listed in a catalog export, which may be stale.

    Entries whose table or column no longer exists are written to ``stale_report`` and do not fail the run.
    """
    check_target(target, mode, options)
    tables = Selection(selection.table_schema, selection.table_name).open(source)
    stale_report.replace(find_stale_entries(catalog_df, selection, tables))
    if stale_count := stale_report.read().count():
        log.warning(
            "%d catalog entries of schema %s describe nothing that exists",
            stale_count,
            selection.table_schema,
        )
    if catalog_tables := select_catalog_columns(catalog_df, selection, tables):
        return run_profile(
            FrameSource(catalog_tables), selection, target, mode=mode, options=options
        )
    log.warning(
        "the catalog lists no existing column of schema %s", selection.table_schema
    )
    target.write(
        create_local_table(
            catalog_df.sparkSession, [], get_profile_schema(options.exact_statistics)
        ),
        mode,
        PROFILE_KEY,
    )
    return read_profile(target)


def run_delimited_profile(
    parsed: ParsedFolder,
    selection: Selection,
    target: Store,
    quarantine: Store,
    *,
    mode: str = "incremental",
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Profile parsed delimited files as the table named in ``selection`` and quarantine malformed records.

    Returns the table's stored profile with a ``malformed_records`` count.
    """
    _require_table(selection)
    quarantine.replace(parsed.malformed)
    source = FrameSource({selection.table_name: parsed.rows})
    profile_df = run_profile(source, selection, target, mode=mode, options=options)
    malformed_count = lit(quarantine.read().count()).cast("bigint")
    return _filter_to_table(profile_df, selection).withColumn(
        "malformed_records", malformed_count
    )


def run_evolving_profile(
    source: Source,
    selection: Selection,
    target: Store,
    *,
    mode: str = "incremental",
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Profile a Parquet table whose files have different columns due to schema evolution.

    Returns the table's stored profile with each column's ``absent_count``.
    """
    _require_table(selection)
    df = source.read(selection.table_schema, selection.table_name)
    profile_df = run_profile(
        FrameSource({selection.table_name: df}),
        selection,
        target,
        mode=mode,
        options=options,
    )
    return (
        _filter_to_table(profile_df, selection)
        .join(count_rows_missing_column(df), "field", "left")
        .fillna(0, ["absent_count"])
    )


def _require_table(selection: Selection) -> None:
    if not selection.table_name:
        raise ValueError("table_name is required")


def _filter_to_table(profile_df: DataFrame, selection: Selection) -> DataFrame:
    schema_profile_df = profile_df.where(col("table_schema") == selection.table_schema)
    return schema_profile_df.where(col("table_name") == selection.table_name)
