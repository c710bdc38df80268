"""Read a `Table` as a stream, so that streaming jobs can be chained.

Watching a table's data directories would also pick up uncommitted writes. Instead, Spark's file source watches
the commit files, and the Parquet reader loads the directories that they reference.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.table import COMMITS_DIR, CORRECTED, FOLLOWED, REPLACED, Table
from skytally.streaming.runner import NotificationStream, CommitMarkers

logger = logging.getLogger(__name__)


class CannotFollowError(RuntimeError):
    """Raised when a source table changes in a way that an append-only stream cannot represent."""


def _get_appended_paths(table: Table, version: int) -> list[str]:
    state = table.state_at(version)
    if state.get("change") == REPLACED:
        raise CannotFollowError(
            f"commit {version} replaced rows of {table.path}; start anew on a new target"
        )
    if state.get("change") == CORRECTED:
        logger.warning(
            "commit %s of %s also corrects earlier rows, which are not delivered again",
            version,
            table.path,
        )
    return state["appended"]


def read_commit_stream(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    commits_per_batch: int | None = None,
) -> NotificationStream:
    """Stream a snapshot of the table at `path`, followed by the rows that later appends and upserts insert.

    Compacted files are not redelivered. Updates to existing rows are only logged, and a commit that replaces rows
    without identifying the new ones fails the stream with `CannotFollowError`.
    """
    reader = spark.readStream.option("wholetext", "true")
    if commits_per_batch:
        reader = reader.option("maxFilesPerTrigger", commits_per_batch)
    commit_files = reader.text(f"{Table(spark, path).must_exist().path}/{COMMITS_DIR}")

    def resolve_commits(commits: DataFrame) -> tuple[DataFrame, CommitMarkers]:
        table = Table(commits.sparkSession, path)
        versions = sorted(version for (version,) in commits.collect())
        # Read consecutive commits starting at version 1 as a single initial snapshot.
        snapshot_version = sum(
            version == expected for expected, version in enumerate(versions, start=1)
        )
        paths = table.state_at(snapshot_version)["paths"] if snapshot_version else []
        paths += [
            appended
            for version in versions[snapshot_version:]
            for appended in _get_appended_paths(table, version)
        ]
        offsets = {FOLLOWED.format(table.path): versions[-1]} if versions else {}
        return table.read(paths).select(*(schema or table.schema)), offsets

    return NotificationStream(
        commit_files.selectExpr(
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS version"
        ),
        resolve_commits,
    )
