"""Parquet tables with atomic commits, so that a job can be safely interrupted and rerun at any point.

Spark's overwrite mode deletes the old rows before writing the new ones, and its append mode duplicates
rows when a job is retried. Instead, every write goes to a new directory, and a small JSON commit file
then lists the directories that make up the table:

    warehouse/_loads/load=v1-5f3a.../month=202401/part-....parquet
    warehouse/_commits/0000000001.json

Until the commit file exists, readers see the previous snapshot. The file also stores writer metadata (`marks`),
such as a replication cursor, which is therefore updated atomically with the data. Replaced files are never
deleted here, because a reader may still be using them; `Table.retired` lists them for external cleanup.
A table supports one writer at a time.

Spark's Parquet reader does not push down `timestamp_ntz` predicates. A table whose `dated_by` names such a
column therefore also stores its date in a hidden `DAY_COLUMN`, which readers can request for data skipping.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schemas import to_ddl
from skytally.sources import files

LOADS_DIR = "_loads"
COMMITS_DIR = "_commits"
DAY_COLUMN = "_day"

# Change types for commits that modify existing rows rather than just move them to other files.
CORRECTED = "corrected"
REPLACED = "replaced"

# Keys in `marks`: staged paths reserved for a later commit, and the last source table version a stream consumed.
RESERVED = "reserved"
FOLLOWED = "followed:{}"

RETIRED_FILE_RETENTION = timedelta(days=7)


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after it was opened. Nothing was committed."""


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


class Table:
    """The Parquet table at `path`, as of its latest commit. The first commit creates it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str] | None = None,
        partition_by: str | None = None,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.version = self._latest_version()
        state = self.state_at(self.version) if self.version else {"dated_by": dated_by}
        self.dated_by: str | None = state.get("dated_by")
        self.schema: Mapping[str, str] | None = state.get("schema") or schema
        self.partition_by: str | None = state.get("partition_by", partition_by)
        self.marks: dict = state.get("marks", {})
        self.paths: list[str] = state.get("paths", [])
        self._staged_schema: Mapping[str, str] | None = None
        if partition_by and partition_by != self.partition_by:
            raise ValueError(f"{self.path} is not partitioned by {partition_by}")

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/{COMMITS_DIR}/{version:010d}.json"

    def state_at(self, version: int) -> dict:
        """Read a commit's metadata, including all table `paths`, the `appended` paths and the `change` type."""
        state = json.loads(files.read_text(self.spark, self._commit_path(version)))
        for key in ("paths", "appended"):
            state[key] = [
                f"{self.path}/{path}" if path.startswith(LOADS_DIR) else path
                for path in state[key]
            ]
        return state

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so the log need not be listed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def must_exist(self) -> "Table":
        """Return this table or raise if it is missing, so that maintenance on a mistyped path is not a silent no-op."""
        if not self.version:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `paths`. Later commits do not affect the result."""
        paths = self.paths if paths is None else paths
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not paths:
            null_exprs = [
                f"cast(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in self.schema.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(self.schema))
        if self.partition_by:
            return (
                reader.option("basePath", f"{self.path}/{LOADS_DIR}")
                .parquet(*paths)
                .drop("load")
            )
        return reader.parquet(*paths)

    def read_dated(self, file_column: str | None = None) -> DataFrame:
        """Read the table with `DAY_COLUMN` if `dated_by` is set, and each row's file URI in `file_column` if given."""
        dfs = [self.read()]
        if self.dated_by:
            managed = {
                path
                for path in self.paths
                if path.startswith(f"{self.path}/{LOADS_DIR}/")
            }
            external = [path for path in self.paths if path not in managed]
            dfs = (
                [
                    self.spark.read.schema(
                        to_ddl({**self.schema, DAY_COLUMN: "date"})
                    ).parquet(*sorted(managed))
                ]
                if managed
                else []
            )
            if external or not managed:
                dfs.append(
                    self.read(external).withColumn(
                        DAY_COLUMN, F.col(self.dated_by).cast("date")
                    )
                )
        extra_cols = (
            {file_column: F.col("_metadata.file_path") if self.paths else F.lit("")}
            if file_column
            else {}
        )
        return reduce(DataFrame.union, (df.withColumns(extra_cols) for df in dfs))

    def partitions(self, paths: Sequence[str] | None = None) -> dict[str, list[str]]:
        """Group the table's partition directories, or the given `paths`, by partition value as a string."""
        partition_dirs: dict[str, list[str]] = {}
        for path in self.paths if paths is None else paths:
            partition_dirs.setdefault(path.rpartition("=")[2], []).append(path)
        return partition_dirs

    def paths_of(self, partition_values: Iterable[object]) -> list[str]:
        """Return the directories for the given partition values."""
        partition_dirs = self.partitions()
        return [
            path
            for value in partition_values
            for path in partition_dirs.get(str(value), [])
        ]

    def has_reached(self, marks: Mapping[str, int] | None) -> bool:
        """Return whether the committed counters are all at least `marks`, meaning that work is already done."""
        return bool(marks) and all(
            self.marks.get(name, -1) >= value for name, value in marks.items()
        )

    def stage(self, df: DataFrame, hidden: Sequence[str] = ()) -> list[str]:
        """Write `df` to a directory not yet visible to readers, and return the paths to pass to `commit`.

        `hidden` columns are written to the files but excluded from the table schema.
        """
        if not self.version and files.list_entries(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds other files; adopt them into a table in a new folder"
            )
        self._staged_schema = {
            name: sql_type for name, sql_type in df.dtypes if name not in hidden
        }
        load_dir = f"{self.path}/{LOADS_DIR}/load=v{self.version + 1}-{uuid4().hex}"
        if self.dated_by in df.columns:
            df = df.withColumn(DAY_COLUMN, F.col(self.dated_by).cast("date"))
        if not self.partition_by:
            df.write.parquet(load_dir)
            return [load_dir]
        df.write.partitionBy(self.partition_by).parquet(load_dir)
        return [entry.path for entry in files.list_entries(self.spark, load_dir)]

    def commit(
        self,
        add: Sequence[str] = (),
        retire: Iterable[str] = (),
        marks: Mapping | None = None,
        *,
        new: Sequence[str] = (),
        change: str | None = REPLACED,
    ) -> list[str]:
        """Atomically add staged paths, remove the directories or files in `retire`, and update `marks`. Returns `add`.

        If nothing is removed, streaming readers treat all added rows as new. Otherwise `new` lists the added
        paths that contain only new rows, and `change` records how existing rows were modified.
        """
        retained_paths = self._without(set(retire))
        schema = self._staged_schema or self.schema
        if retained_paths and schema != self.schema:
            raise ValueError(f"the columns {schema} do not match those of {self.path}")
        if retained_paths == self.paths:
            new, change = add, None
        self.dated_by = self.dated_by if self.dated_by in (schema or ()) else None
        state = {
            "schema": schema,
            "dated_by": self.dated_by,
            "partition_by": self.partition_by,
            "marks": {**self.marks, **(marks or {})},
            "paths": [
                path.removeprefix(f"{self.path}/") for path in (*retained_paths, *add)
            ],
            "appended": [path.removeprefix(f"{self.path}/") for path in new],
            "change": change,
        }
        try:
            files.create_text_atomically(
                self.spark, self._commit_path(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.path) from error
        self.version += 1
        self.schema, self.marks, self.paths = (
            schema,
            state["marks"],
            [*retained_paths, *add],
        )
        return list(add)

    def _without(self, retire: set[str]) -> list[str]:
        """Return the table's paths excluding `retire`. Partially removed directories expand to their other files."""
        parent_dirs = {_parent(path) for path in retire}
        paths = []
        for path in self.paths:
            paths += (
                [entry.path for entry in files.list_entries(self.spark, path)]
                if path in parent_dirs
                else [path]
            )
        return [path for path in paths if path not in retire]

    def append(self, df: DataFrame, marks: Mapping | None = None) -> list[str]:
        """Append `df` and return the paths written."""
        return self.commit(self.stage(df), marks=marks)

    def replace(self, df: DataFrame, marks: Mapping | None = None) -> list[str]:
        """Overwrite the entire table with `df`."""
        return self.commit(self.stage(df), self.paths, marks)

    def replace_partitions(
        self, df: DataFrame, also: Iterable[object] = ()
    ) -> list[str]:
        """Overwrite the partitions present in `df`, plus those in `also` even if `df` has no rows for them."""
        staged_paths = self.stage(df)
        return self.commit(
            staged_paths, self.paths_of([*self.partitions(staged_paths), *also])
        )

    def adopt(self, source_path: str) -> "Table":
        """Create an unpartitioned table as a shallow clone of `source_path`. Its files are never copied or modified."""
        source_table = Table(self.spark, source_path)
        if self.version or self.partition_by or source_table.partition_by:
            raise ValueError(
                "only a new table can adopt rows, and neither side may be partitioned"
            )
        self.schema = self.schema or dict(read_table(self.spark, source_path).dtypes)
        self.commit(source_table.paths if source_table.version else [source_table.path])
        return self

    def retired(
        self,
        min_age: timedelta = RETIRED_FILE_RETENTION,
        dependents: Sequence[str] = (),
    ) -> list[str]:
        """List the table's own directories and files that are no longer referenced and can be deleted.

        Paths that were in the table or being written within `min_age` are retained for running jobs. Paths that the
        tables at `dependents` reference, or that their streams have yet to consume, are retained regardless of age.
        """
        live_paths = set(self.marks.get(RESERVED) or ())
        min_consumed_version = self.version
        for dependent in (Table(self.spark, path).must_exist() for path in dependents):
            live_paths.update(dependent.paths)
            min_consumed_version = min(
                min_consumed_version,
                dependent.marks.get(FOLLOWED.format(self.path), min_consumed_version),
            )

        def is_expired(path: str) -> bool:
            return files.get_age_seconds(self.spark, path) >= min_age.total_seconds()

        for version in range(self.version, 0, -1):
            live_paths.update(self.state_at(version)["paths"])
            if version <= min_consumed_version + 1 and is_expired(
                self._commit_path(version)
            ):
                break
        partly_live_dirs = {_parent(path) for path in live_paths} - live_paths
        unused_paths = []
        for load_dir in files.list_entries(self.spark, f"{self.path}/{LOADS_DIR}"):
            entries = (
                files.list_entries(self.spark, load_dir.path)
                if load_dir.path in partly_live_dirs
                else [load_dir]
            )
            unused_paths += [
                entry.path
                for entry in entries
                if entry.path not in live_paths and is_expired(entry.path)
            ]
        return unused_paths


def read_table(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a `Table` or plain Parquet files, using the declared `schema` if one is given."""
    table = Table(spark, path)
    if table.version:
        return table.read().select(*schema) if schema else table.read()
    return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(
        table.path
    )


def read_dated(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read like `read_table`, including `DAY_COLUMN` for `filter_day_range` if the table stores it."""
    table = Table(spark, path)
    return (
        table.read_dated().select(*schema, DAY_COLUMN)
        if table.dated_by
        else read_table(spark, path, schema)
    )


def filter_day_range(
    df: DataFrame, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Filter `read_dated` output to an inclusive date range, skipping files for other days, and drop `DAY_COLUMN`.

    Returns `df` unchanged if it has no `DAY_COLUMN`.
    """
    return (
        df.filter(f"{DAY_COLUMN} BETWEEN DATE '{start}' AND DATE '{end}'").drop(
            DAY_COLUMN
        )
        if DAY_COLUMN in df.columns
        else df
    )
