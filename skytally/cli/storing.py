"""Subcommands for table replication and warehouse maintenance."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.cli import arguments
from skytally.cli.arguments import (
    DATABASE,
    LOAD_TIME,
    LOG,
    QUARANTINE,
    SOURCE,
    TARGET,
    Commands,
    option,
    required_option,
)
from skytally.functions.times import utc_now
from skytally.plans.chains import load_then_transform
from skytally.replication import current, shards
from skytally.replication import sync as syncing
from skytally.replication.run_log import Stream
from skytally.replication.sharded_sync import ShardingConfig, sync_in_shards
from skytally.schemas import OBSERVATIONS, STAGED_OBSERVATIONS
from skytally.sources import jdbc, merge
from skytally.sources.datasets import read_for_parsing
from skytally.sources.table import RETIRED_FILE_RETENTION, Table, read_dated, read_table
from skytally.warehouse import loading, maintenance

commands = Commands()


@commands(
    SOURCE,
    TARGET,
    required_option(
        "--mode",
        "replace the target, append past its cursor, or append all",
        choices=syncing.MODES,
    ),
    LOG,
    option("--cursor", "the rising integer column (default %(default)s)", default="id"),
    option(
        "--stream-name",
        "the name of the replicated table (default %(default)s)",
        default=Stream.name,
    ),
    option("--where", "a SQL condition for the rows to keep"),
    option(
        "--select", "SQL expressions that reshape the rows", nargs="+", default=["*"]
    ),
    option("--typed", "write typed rows instead of JSON records", action="store_true"),
    option("--jdbc-url", "read --source as a table of this database"),
    *DATABASE,
)
def sync(spark: SparkSession, args: Namespace) -> None:
    """Replicate a table from files or a JDBC source."""

    def read_source(after: int | None) -> DataFrame:
        if args.jdbc_url:
            return jdbc.read_database(
                spark,
                arguments.database_from_args(args),
                args.source,
                args.cursor,
                after=after,
            )
        return read_table(spark, args.source)

    config = syncing.Replication(
        args.target,
        args.log,
        Stream(args.stream_name),
        args.cursor,
        where=F.expr(args.where) if args.where else None,
        transform=lambda df: df.selectExpr(*args.select),
        as_json=not args.typed,
    )
    syncing.sync(spark, read_source, config, args.mode)


@commands(
    SOURCE,
    TARGET,
    LOG,
    required_option("--by", "what to split by", choices=(*shards.GRAINS, "id")),
    option(
        "--ids-per-shard",
        "the width of id shards (default %(default)s)",
        type=int,
        default=ShardingConfig.ids_per_shard,
    ),
    option(
        "--at-once",
        "how many shards move side by side (default %(default)s)",
        type=int,
        default=ShardingConfig.at_once,
    ),
)
def sync_shards(spark: SparkSession, args: Namespace) -> None:
    """Fully refresh the raw replica shard by shard. Rerunning after a failure syncs only the incomplete shards."""
    df = read_dated(spark, args.source, OBSERVATIONS)
    sharding = ShardingConfig(args.by, args.ids_per_shard, args.at_once)
    sync_in_shards(df, syncing.Replication(args.target, args.log), sharding)


@commands(
    SOURCE,
    TARGET,
    option(
        "--key", "the unique, numeric column (default %(default)s)", default="raw_id"
    ),
    required_option("--jdbc-url", "the database that holds --target"),
    *DATABASE,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export rows to a JDBC table, appending only those not already present."""
    jdbc.write_database(
        read_table(spark, args.source),
        arguments.database_from_args(args),
        args.target,
        args.key,
    )


@commands(
    SOURCE,
    TARGET,
    required_option("--by", "what to split by", choices=(*shards.GRAINS, "id")),
    option(
        "--count",
        "the number of shards by id (default %(default)s)",
        type=int,
        default=16,
    ),
    option("--redo", "write only this shard again", metavar="SHARD"),
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Split the operational table into independently transferable shards and print their paths."""
    df = read_table(spark, args.source, OBSERVATIONS)
    shard_key = (
        shards.key_shard(df, args.count)
        if args.by == "id"
        else shards.time_shard(args.by)
    )
    if args.redo:
        if args.by != "id":
            df = shards.filter_time_shard(
                read_dated(spark, args.source, OBSERVATIONS), args.by, args.redo
            )
        table = shards.rewrite_shard(df, args.target, shard_key, args.redo)
    else:
        table = shards.write_shards(df, args.target, shard_key)
    print(*table.paths, sep="\n")


@commands(
    SOURCE,
    TARGET,
    QUARANTINE,
    option("--loads", "commit in this many steps", type=int, default=1),
)
def merge_replica(spark: SparkSession, args: Namespace) -> None:
    """Merge replica records into a typed table that holds the current version of each row."""
    current.merge_backlog(
        read_for_parsing(spark, args.source, "raw_records"),
        args.target,
        args.quarantine,
        args.loads,
    )


@commands(
    SOURCE,
    TARGET,
    QUARANTINE,
    LOAD_TIME,
    option("--append", "add to the warehouse", action="store_true"),
)
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the operational rows into the warehouse, either overwriting or appending."""
    load_fn = loading.append_rows if args.append else loading.load_snapshot
    load_fn(
        read_table(spark, args.source, OBSERVATIONS),
        args.target,
        args.quarantine,
        args.load_time or utc_now(),
    )


@commands(
    SOURCE,
    required_option(
        "--target", "the folder for the raw table, the quarantines and the warehouse"
    ),
    LOAD_TIME,
)
def rebuild_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load replica records and, if that succeeds, rebuild the warehouse from them."""
    load_then_transform(
        read_for_parsing(spark, args.source, "raw_records"),
        args.target,
        args.load_time or utc_now(),
    )


@commands(
    SOURCE,
    required_option("--observations", "the operational table"),
    TARGET,
    QUARANTINE,
    LOAD_TIME,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the warehouse's monthly partitions with staged readings missing from the operational table."""
    staged_df = read_table(spark, args.source, STAGED_OBSERVATIONS)
    late_df = loading.find_late_readings(
        staged_df, read_table(spark, args.observations, OBSERVATIONS)
    )
    loading.backfill(late_df, args.target, args.quarantine, args.load_time or utc_now())


@commands(
    required_option("--target", "the warehouse"),
    arguments.time_option("--as-of", "now by default"),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete warehouse rows past the one-year retention period and report the deletions per month."""
    as_of = args.as_of or utc_now()
    report = maintenance.delete_expired_rows(spark, args.target, as_of)
    report.filter(F.col("month") <= maintenance.get_last_expiring_month(as_of)).orderBy(
        "month"
    ).show(truncate=False)


@commands(required_option("--target", "the warehouse"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the monthly warehouse partitions fragmented by appends, and list them."""
    print(*maintenance.compact(spark, args.target), sep="\n")


@commands(
    required_option("--target", "an unpartitioned table"),
    option("--order", "columns to sort by", nargs="+", default=()),
)
def merge_small_files(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by frequent appends into larger ones."""
    print(
        merge.compact_small_files(Table(spark, args.target).must_exist(), args.order),
        "files merged",
    )


@commands(
    SOURCE,
    TARGET,
    option(
        "--dated-by",
        "a time column by which filters shall skip files written from now on",
    ),
)
def adopt(spark: SparkSession, args: Namespace) -> None:
    """Create a table from existing Parquet files without copying or modifying them."""
    Table(spark, args.target, dated_by=args.dated_by).adopt(args.source)


@commands(
    required_option("--target", "any table"),
    option(
        "--min-age",
        "days since a file was in use (default %(default)s)",
        type=int,
        default=RETIRED_FILE_RETENTION.days,
    ),
    option(
        "--dependents",
        "the tables that have adopted it, or are fed by a stream from it",
        nargs="+",
        default=(),
    ),
)
def retired_files(spark: SparkSession, args: Namespace) -> None:
    """List a table's unreferenced directories and files, which can be deleted to reclaim storage."""
    for path in (
        Table(spark, args.target)
        .must_exist()
        .retired(timedelta(days=args.min_age), args.dependents)
    ):
        print(path)
