"""Exact column profiles and data tests for tables of any size, on Spark."""

from colcensus.operators.columns import ColumnSet
from colcensus.operators.profile import profile_tables
from colcensus.options import ProfileOptions
from colcensus.plans.profile_run import (
    check_profile_keys,
    read_profile,
    resume_profile,
    run_first_stage,
    run_profile,
)
from colcensus.plans.refresh import refresh_profile
from colcensus.schema import PROFILE_KEY, PROFILE_SCHEMA
from colcensus.sinks import FolderStore
from colcensus.sources import CatalogSource, FrameSource, ParquetSource, Selection

__all__ = [
    "PROFILE_KEY",
    "PROFILE_SCHEMA",
    "CatalogSource",
    "ColumnSet",
    "FolderStore",
    "FrameSource",
    "ParquetSource",
    "ProfileOptions",
    "Selection",
    "check_profile_keys",
    "profile_tables",
    "read_profile",
    "refresh_profile",
    "resume_profile",
    "run_first_stage",
    "run_profile",
]
