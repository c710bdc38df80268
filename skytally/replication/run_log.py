"""Time a replication run and log its outcome in the format that `log_reports` reads."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import utc_now
from skytally.schemas import SYNC_LOGS, to_ddl
from skytally.sources import files

logger = logging.getLogger(__name__)

SUMMARY_PREFIX = "sync summary: "
FAILURE_PREFIX = "sync failure: "

READ_SOURCE = "readFromSource"
READ_DESTINATION = "readFromDest"
PROCESS = "processFromSource"
WRITE = "writeToDest"
COMMIT = "processFromDest"

# Each summary phase spans from the start of its first stage to the end of its last stage.
_PHASES = {
    "sourceRead": (READ_SOURCE, WRITE),
    "destinationWrite": (WRITE, COMMIT),
    "replication": (READ_DESTINATION, COMMIT),
}

_FAILURE_KINDS = {
    READ_SOURCE: "connection",
    READ_DESTINATION: "connection",
    PROCESS: "format",
}

_MAX_ENTRIES = 1_000_000

# Spark reads lazily, so source failures surface in the write stage with one of these markers in the message.
_SOURCE_FAILURE_MARKERS = ("FAILED_READ_FILE", "FAILED_JDBC", "JDBCRDD")


class SyncError(RuntimeError):
    """Raised when a run fails without committing. `kind` is "connection", "format" or "write"."""

    def __init__(self, kind: str, message: str):
        super().__init__(message)
        self.kind = kind


def build_sync_error(stage: str, cause: Exception, scope: str = "") -> SyncError:
    """Wrap a stage failure in a `SyncError`. The cause's message is omitted as it may contain a URL with a password."""
    is_source_failure = any(marker in str(cause) for marker in _SOURCE_FAILURE_MARKERS)
    kind = "connection" if is_source_failure else _FAILURE_KINDS.get(stage, "write")
    error = SyncError(
        kind,
        f"{kind} failure in {stage}{scope and f' of {scope}'}: {type(cause).__name__}",
    )
    error.__cause__ = cause
    return error


@dataclass(frozen=True)
class Stream:
    """The name and source schema of a replicated table."""

    name: str = "readings"
    namespace: str | None = "public"


@dataclass(frozen=True)
class SyncCounts:
    """Record and byte counts for a run. Bytes measure JSON payloads, or only the written files for typed rows."""

    records_emitted: int = 0
    records_filtered_out: int = 0
    records_committed: int = 0
    bytes_committed: int = 0
    bytes_filtered_out: int = 0


class SyncRun:
    """Context manager for one run. On exit, it writes the run's log entries to a single file in the log folder.

    `sync_id` is the run's start time in epoch milliseconds, so failed runs also get their own id.
    """

    def __init__(self, spark: SparkSession, log_folder: str, stream: Stream):
        self.sync_id = time.time_ns() // 1_000_000
        self.counts = SyncCounts()
        self._spark = spark
        self._log_folder = log_folder
        self._stream = stream
        self._stages: dict[str, tuple[int, int]] = {}
        self._entries: list[str] = []

    def __enter__(self) -> "SyncRun":
        self._log(logging.INFO, "sync started")
        return self

    def __exit__(self, _error_type, error: BaseException | None, _traceback) -> None:
        if isinstance(error, SyncError):
            self.report(error)
        self._log(
            logging.INFO,
            SUMMARY_PREFIX
            + json.dumps(self._summary("failed" if error else "completed")),
        )
        try:
            files.create_text_atomically(
                self._spark,
                f"{self._log_folder}/{self.sync_id}.json",
                "\n".join(self._entries),
            )
        except (OSError, Py4JError):
            if not error:
                raise
            logger.error(
                "the log of the failed run %s could not be written either", self.sync_id
            )

    def report(self, error: SyncError) -> None:
        """Log a failure, whether or not it ends the run."""
        self._log(
            logging.ERROR,
            FAILURE_PREFIX + json.dumps({"kind": error.kind, "message": str(error)}),
        )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a stage and wrap any exception it raises in a `SyncError`."""
        start_ns = time.time_ns()
        try:
            yield
        except Exception as cause:
            raise build_sync_error(name, cause) from cause
        finally:
            self._stages[name] = (start_ns, time.time_ns())

    def _log(self, level: int, message: str) -> None:
        logger.log(level, "%s", message)
        entry = f"{utc_now():%Y-%m-%d %H:%M:%S} replicator {logging.getLevelName(level)} {message}"
        log_id = self.sync_id * _MAX_ENTRIES + len(self._entries)
        self._entries.append(
            json.dumps({"log_id": log_id, "sync_id": self.sync_id, "entry": entry})
        )

    def _summary(self, status: str) -> dict:
        stats = {
            "recordsEmitted": self.counts.records_emitted,
            "recordsFilteredOut": self.counts.records_filtered_out,
            "recordsCommitted": self.counts.records_committed,
            "bytesEmitted": self.counts.bytes_committed
            + self.counts.bytes_filtered_out,
            "bytesFilteredOut": self.counts.bytes_filtered_out,
            "bytesCommitted": self.counts.bytes_committed,
        }
        stream_stats = {
            "streamName": self._stream.name,
            "streamNamespace": self._stream.namespace,
            "stats": stats,
        }
        phase_times = {}
        for phase, (first_stage, last_stage) in _PHASES.items():
            if last_stage in self._stages:
                phase_times[f"{phase}StartTime"] = (
                    self._stages[first_stage][0] // 1_000_000
                )
                phase_times[f"{phase}EndTime"] = (
                    self._stages[last_stage][1] // 1_000_000
                )
        return {
            "status": status,
            "recordsSynced": self.counts.records_committed,
            "bytesSynced": self.counts.bytes_committed,
            "startTime": self.sync_id,
            "endTime": time.time_ns() // 1_000_000,
            "totalStats": stats | phase_times,
            "streamStats": [stream_stats],
            "performanceMetrics": {
                name: {
                    "elapsedTimeInNanos": end - start,
                    "executionCount": 1,
                    "avgExecTimeInNanos": end - start,
                }
                for name, (start, end) in self._stages.items()
            },
        }


def read_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read the entries of all runs in a log folder with the `sync_logs` schema."""
    return spark.read.schema(to_ddl(SYNC_LOGS)).json(str(log_folder))
