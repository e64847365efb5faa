"""Fault injection for streaming jobs: fail after a micro-batch is written but before its checkpoint is committed."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from logtide.streaming.group import BatchWriter, StreamGroup


class RehearsedCrash(Exception):
    """Raised deliberately after a micro-batch has been written."""


class CrashingGroup(StreamGroup):
    """A stream group whose queries each fail after writing one micro-batch, forcing a replay on restart."""

    def for_each_batch(
        self, name: str, df: DataFrame, write_batch: BatchWriter
    ) -> None:
        def write_and_fail(batch_df: DataFrame, label: str) -> None:
            write_batch(batch_df, label)
            raise RehearsedCrash(f"{name} stops before committing {label}")

        super().for_each_batch(name, df, write_and_fail)

    def wait(self) -> None:
        for query in self.queries.values():
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                if RehearsedCrash.__name__ not in str(exc):
                    raise
