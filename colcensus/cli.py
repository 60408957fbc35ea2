"""The command line: profile a schema, resume or refresh a profile, run data tests, show a profile, or run a job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from colcensus.filesystem import HadoopPath
from colcensus.jobs.listing import get_all_jobs
from colcensus.operators.profile import build_table_overview
from colcensus.options import INFERENCE_MODES, ProfileOptions
from colcensus.plans.declared_tests import parse_suite, run_declared_tests
from colcensus.plans.profile_run import (
    check_profile_keys,
    read_profile,
    resume_profile,
    run_first_stage,
    run_profile,
)
from colcensus.plans.refresh import refresh_profile
from colcensus.plans.rule_checks import run_catalog_checks
from colcensus.plans.verdicts import CheckFailed, requiring_passes
from colcensus.session import build_session
from colcensus.sinks import WRITE_MODES, CatalogStore, DatabaseStore, FolderStore, Store
from colcensus.sources import (
    CatalogSource,
    Database,
    DatabaseSource,
    ParquetSource,
    Selection,
    Source,
)

EXIT_CHECK_FAILED = 1
EXIT_REFUSED = 2

_SOURCE_HELP = "'catalog', 'jdbc', or a folder laid out as <schema>/<table>"
_STORE_HELP = "'catalog:<table>', 'jdbc:<schema>.<table>', or a folder"


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("colcensus").setLevel(logging.INFO)
    try:
        with requiring_passes():
            arguments.run(arguments)
    except CheckFailed:
        return EXIT_CHECK_FAILED
    except (FileNotFoundError, LookupError, ValueError) as error:
        print(f"colcensus: {error}", file=sys.stderr)
        return EXIT_REFUSED
    return 0


def _run_profile(arguments: argparse.Namespace) -> None:
    target = _store(arguments.target)
    run_profile(
        _source(arguments),
        _build_selection(arguments),
        target,
        mode=arguments.mode,
        options=_options(arguments),
        stage=_store(arguments.stage) if arguments.stage else None,
    )
    if arguments.mode != "append":
        check_profile_keys(target)


def _run_stage(arguments: argparse.Namespace) -> None:
    stage = _store(arguments.stage)
    run_first_stage(
        _source(arguments),
        _build_selection(arguments),
        stage,
        options=_options(arguments),
    )


def _run_resume(arguments: argparse.Namespace) -> None:
    stage = _store(arguments.stage)
    target = _store(arguments.target)
    resume_profile(_source(arguments), stage, target, mode=arguments.mode)


def _run_refresh(arguments: argparse.Namespace) -> None:
    source = _source(arguments)
    if not isinstance(source, ParquetSource):
        raise ValueError("only a folder's tables show their changes without being read")
    target = _store(arguments.target)
    run_log = _store(arguments.log)
    refresh_profile(
        source, arguments.table_schema, target, run_log, options=_options(arguments)
    )


def _run_check(arguments: argparse.Namespace) -> None:
    suite_path = HadoopPath(_spark(), arguments.tests)
    if not suite_path.exists():
        raise FileNotFoundError(f"there is no declaration at {arguments.tests}")
    tests = parse_suite(suite_path.read_text())
    run_declared_tests(
        _spark(),
        _source(arguments),
        tests,
        _store(arguments.target),
        _store(arguments.violations),
    )


def _run_test(arguments: argparse.Namespace) -> None:
    check_profile_keys(_store(arguments.target))


def _run_check_catalog(arguments: argparse.Namespace) -> None:
    catalog_df = _spark().read.parquet(arguments.catalog)
    report_store = _store(arguments.target)
    run_catalog_checks(
        _source(arguments), catalog_df, arguments.table_schema, report_store
    )


def _run_show(arguments: argparse.Namespace) -> None:
    profile_df = read_profile(_store(arguments.target))
    if arguments.tables:
        profile_df = build_table_overview(profile_df).orderBy(
            "table_schema", "table_name"
        )
    profile_df.show(arguments.rows, truncate=False, vertical=not arguments.tables)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = get_all_jobs()[arguments.name]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = job(
        _spark(),
        arguments.data,
        **({"output": arguments.output} if accepts_output else {}),
    )
    if arguments.output:
        result_store = FolderStore(_spark(), f"{arguments.output}/result")
        result_store.replace(result_df)
        result_df = result_store.read()
    result_df.show(arguments.rows)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _source(arguments: argparse.Namespace) -> Source:
    if arguments.source == "catalog":
        return CatalogSource(_spark())
    if arguments.source == "jdbc":
        return DatabaseSource(
            _spark(), Database.from_environment(), arguments.connections
        )
    return ParquetSource(_spark(), arguments.source, evolving=arguments.evolving)


def _store(location: str) -> Store:
    scheme, _, name = location.partition(":")
    if scheme == "catalog":
        return CatalogStore(_spark(), name)
    if scheme == "jdbc":
        table_schema, _, table_name = name.partition(".")
        if not table_name:
            raise ValueError("a database target is written as jdbc:<schema>.<table>")
        return DatabaseStore(
            _spark(), Database.from_environment(), table_schema, table_name
        )
    return FolderStore(_spark(), location)


def _build_selection(arguments: argparse.Namespace) -> Selection:
    return Selection(
        arguments.table_schema, arguments.table_name, arguments.table_columns
    )


def _options(arguments: argparse.Namespace) -> ProfileOptions:
    return ProfileOptions(
        **{
            option.name: getattr(arguments, option.name)
            for option in fields(ProfileOptions)
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    source, selection, options, target, mode = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("--source", required=True, help=_SOURCE_HELP)
    source.add_argument(
        "--evolving",
        action="store_true",
        help="take a Parquet table's columns from all its files",
    )
    source.add_argument(
        "--connections",
        type=int,
        default=8,
        help="parallel connections per database table",
    )
    selection.add_argument(
        "--table-schema", required=True, help="the schema to profile"
    )
    selection.add_argument("--table-name", default="", help="only this table")
    selection.add_argument(
        "--table-columns", default="", help="only these comma-separated columns"
    )
    defaults = ProfileOptions()
    options.add_argument(
        "--max-char-length",
        type=int,
        default=defaults.max_char_length,
        help="clip length in lists",
    )
    options.add_argument(
        "--max-modes", type=int, default=defaults.max_modes, help="values listed"
    )
    options.add_argument(
        "--max-patterns",
        type=int,
        default=defaults.max_patterns,
        help="patterns listed",
    )
    options.add_argument(
        "--precision", type=int, default=defaults.precision, help="decimals kept"
    )
    options.add_argument(
        "--inference", choices=INFERENCE_MODES, default=defaults.inference
    )
    options.add_argument(
        "--collation", help="compare values and patterns under this Spark collation"
    )
    options.add_argument(
        "--exact-statistics",
        action="store_true",
        help="keep every digit of numeric statistics",
    )
    options.add_argument(
        "--version", default=defaults.version, help="label stored with the rows"
    )
    target.add_argument("--target", required=True, help=_STORE_HELP)
    mode.add_argument("--mode", choices=WRITE_MODES, default="incremental")

    parser = argparse.ArgumentParser(prog="colcensus", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    profile = add_command(
        "profile",
        _run_profile,
        "profile and store columns",
        source,
        selection,
        options,
        target,
        mode,
    )
    profile.add_argument(
        "--stage",
        help="also store the first stage here, so that the run can be resumed",
    )
    stage = add_command(
        "stage", _run_stage, "store the first stage alone", source, selection, options
    )
    stage.add_argument("--stage", required=True, help=_STORE_HELP)
    resume = add_command(
        "resume",
        _run_resume,
        "finish a run from its stored stage and options",
        source,
        target,
        mode,
    )
    resume.add_argument("--stage", required=True, help=_STORE_HELP)
    refresh = add_command(
        "refresh",
        _run_refresh,
        "profile only a schema's new and changed tables",
        source,
        options,
        target,
    )
    refresh.add_argument(
        "--table-schema", required=True, help="the schema to bring up to date"
    )
    refresh.add_argument(
        "--log",
        required=True,
        help=f"where each table's outcome is kept: {_STORE_HELP}",
    )
    check = add_command(
        "check", _run_check, "run the data tests declared in a file", source, target
    )
    check.add_argument(
        "--tests",
        required=True,
        help="a JSON file of unique, not_null and unique_combination tests",
    )
    check.add_argument("--violations", required=True, help=_STORE_HELP)
    add_command(
        "test",
        _run_test,
        "test that a stored profile's key is unique and never null",
        target,
    )
    check_catalog = add_command(
        "check-catalog",
        _run_check_catalog,
        "test schemas against their catalog's rules",
        source,
        target,
    )
    check_catalog.add_argument(
        "--catalog",
        required=True,
        help="a Parquet export of information_schema.columns",
    )
    check_catalog.add_argument(
        "--table-schema", required=True, nargs="+", help="the schemas to test"
    )
    show = add_command("show", _run_show, "print a stored profile", target)
    show.add_argument(
        "--tables",
        action="store_true",
        help="one line per table instead of each column",
    )
    show.add_argument("--rows", type=int, default=100, help="the most rows to print")
    add_command("jobs", _list_jobs, "list the ready-made jobs and what each does")
    job = add_command("job", _run_job, "run a ready-made job")
    job.add_argument("name", choices=get_all_jobs(), metavar="name")
    job.add_argument(
        "--data", required=True, help="the folder that holds the chain's tables"
    )
    job.add_argument(
        "--output", help="keep the job's tables, and its result, under this folder"
    )
    job.add_argument("--rows", type=int, default=20, help="the most rows to print")
    return parser
