"""First-stage checkpoint that tracks its run options and the targets it was published to."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from colcensus.operators.frames import conform_to_schema, null_safe_join
from colcensus.options import ProfileOptions
from colcensus.schema import get_first_stage_schema
from colcensus.sinks.store import Store

_PUBLISHED_KEY = "published"


class Stage:
    """Checkpointed first-stage results. The ``run`` column holds the options and each target's publish state.

    Writing a new checkpoint resets the publish states (``receipts``), so it is always published,
    even if its statistics match the previous checkpoint's.
    """

    def __init__(
        self, store: Store, options: ProfileOptions, receipts: dict[str, str | int]
    ) -> None:
        self._store = store
        self.options = options
        self._receipts = receipts

    @classmethod
    def create(cls, store: Store, df: DataFrame, options: ProfileOptions) -> Stage:
        stage = cls(store, options, {})
        stage._save(df)
        return stage

    @classmethod
    def open(cls, store: Store) -> Stage:
        stored_df = store.read()
        if "run" not in stored_df.columns or stored_df.isEmpty():
            raise ValueError(
                "the stored stage does not say which run made it; store it again"
            )
        run_metadata = json.loads(stored_df.first().run)
        return cls(
            store, ProfileOptions(**run_metadata["options"]), run_metadata["receipts"]
        )

    def rows(self) -> DataFrame:
        return conform_to_schema(
            self._store.read(), get_first_stage_schema(self.options.exact_statistics)
        )

    def is_published(self, target: Store) -> bool:
        publish_state = self._receipts.get(target.identity)
        if publish_state is None or not target.exists():
            return False
        return (
            publish_state == _PUBLISHED_KEY or self._rows_alike(target) > publish_state
        )

    def note_appending(self, target: Store) -> None:
        """Record the target's matching row count before an append, so a retry can avoid appending twice."""
        self._note(target, self._rows_alike(target) if target.exists() else 0)

    def note_published(self, target: Store) -> None:
        self._note(target, _PUBLISHED_KEY)

    def _note(self, target: Store, publish_state: str | int) -> None:
        self._receipts[target.identity] = publish_state
        self._save(self.rows())

    def _rows_alike(self, target: Store) -> int:
        staged_df = self.rows().withColumn("ver", lit(self.options.version))
        return null_safe_join(
            target.read(), staged_df, staged_df.columns, "left_semi"
        ).count()

    def _save(self, df: DataFrame) -> None:
        run_metadata = json.dumps(
            {"options": asdict(self.options), "receipts": self._receipts}
        )
        self._store.replace(df.withColumn("run", lit(run_metadata)))
