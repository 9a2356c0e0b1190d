"""A keyed merge-on-read table, stored as an append-only log of change sets.

Updates are few but scattered, so on a large table each delivery would rewrite nearly every file.
Appending the change set writes only the changed rows instead. Readers filter out rows superseded
by a later change set, and the log is periodically compacted into a snapshot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import Columns
from larder.operators.merge import as_inserts, is_added
from larder.operators.narrowing import join_few
from larder.sources.tables import Increment, Table

MAX_CHANGE_SETS = 50
_LOG_SOURCE = "change log"


class ChangeLog:
    """A table stored under ``path`` as a ``changes`` log and, once compacted, a ``snapshot``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        file_format: str = "parquet",
    ):
        self.columns = columns
        self.keys = list(keys)
        log_columns = {**columns, "change_type": "string", "change_no": "int"}
        self._log = Table(spark, f"{path}/changes", log_columns, file_format)
        self._snapshot = Table(spark, f"{path}/snapshot", columns, file_format)

    def exists(self) -> bool:
        return self._log.exists()

    def needs(self, increment: Increment) -> bool:
        """Return whether the increment has yet to be applied. Check this before writing."""
        return self._log.needs(increment)

    def last_change(self) -> int:
        """Return the number of the latest change set, or -1 if there is none."""
        return self._log.last_load()

    def progress(self, source: str) -> int:
        """Return the number of the last increment applied from ``source``, or -1 if none."""
        return self._log.progress(source)

    def apply(self, changes_df: DataFrame, *increments: Increment) -> None:
        """Append an increment's change set, which may be derived from this table."""
        change_no = self.last_change() + 1
        numbered_df = changes_df.withColumn("change_no", F.lit(change_no))
        self._log.append(numbered_df.select(*self._log.columns), *increments)
        if change_no - self._snapshot.progress(_LOG_SOURCE) >= MAX_CHANGE_SETS:
            self.compact()

    def changes(self, after: int) -> DataFrame:
        """Return the rows of all change sets numbered higher than ``after``."""
        return self._log.read(after).drop("change_no")

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. Pass ``key_filter`` to prune keys early for a cheaper read."""
        join = DataFrame.join if key_filter else join_few
        key_filter = key_filter or (lambda df: df)
        log_df = key_filter(self._log.read(after=self._snapshot.progress(_LOG_SOURCE)))
        versions_df = log_df.filter(is_added())
        if self._snapshot.exists():
            snapshot_df = as_inserts(key_filter(self._snapshot.read())).withColumn(
                "change_no", F.lit(-1)
            )
            versions_df = versions_df.unionByName(snapshot_df)
        corrections_df = log_df.filter(F.col("change_type") != "inserted")
        latest_df = corrections_df.groupBy(*self.keys).agg(
            F.max("change_no").alias("corrected_in")
        )
        is_current = "corrected_in IS NULL OR corrected_in <= change_no"
        return (
            join(versions_df, latest_df, self.keys, "left")
            .filter(is_current)
            .select(*self.columns)
        )

    def compact(self) -> None:
        """Merge all change sets into the snapshot, so that reads become a plain scan again."""
        increment = Increment(_LOG_SOURCE, self.last_change())
        if self._snapshot.needs(increment):
            self._snapshot.overwrite(self.read(), increment)
