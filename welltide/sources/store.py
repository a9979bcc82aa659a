"""The sample store: parquet partitioned by UTC day, with idempotent upserts and retention."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.session import new_run_dir

DAY_COLUMN = "dt"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Samples take about 4 bytes in a file, 35 in a shuffle and 250 in a task's memory.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
TEXT_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
# Folders of materialized tables, for as long as their DataFrames are in use.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", partitions: str = "dynamic") -> None:
    """Write parquet; with ``partitions="dynamic"`` an overwrite replaces only the partitions
    present in ``df``."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", partitions)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, the shuffle files of a query go as soon as it has ended, not when the driver
    happens to collect garbage. For queries that run once."""
    return _settings(spark, {SHUFFLE_CLEANUP: "true"})


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, tasks read and exchange less at once. For rows like samples, which are small
    in files and shuffles and many times larger in memory."""
    return _settings(spark, SMALL_TASKS)


def text_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Python gets fewer rows at once. For texts: a batch is held several times while
    it is made, sent and read, and the usual one has 10,000 rows."""
    return _settings(spark, TEXT_BATCHES)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a parquet table in a fresh folder of the checkpoint folder, and read
    back: later steps start from files instead of lineage (a lost executor recomputes nothing
    before it), and unlike an eager ``checkpoint()`` the plan runs only once."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    with shuffles_removed(df.sparkSession):
        write_table(df, path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` has written in this run, once nothing reads them any more."""
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            hpath = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _key_match(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def merge_into_store(spark: SparkSession, updates: DataFrame, store: str, key: Sequence[str],
                     ts_column: str = "ts") -> None:
    """Upsert ``updates`` into the store at ``store``, keyed by ``key``; the update wins.

    Only the days present in the updates are rewritten (dynamic partition overwrite). The merged
    rows of those days are materialized first, so the write does not read the files it replaces
    and a lost executor recomputes from those files. Merging the same rows again changes
    nothing.
    """
    key = list(key)
    fresh = updates.dropDuplicates(key).withColumn(DAY_COLUMN, utc_day(F.col(ts_column)))
    with small_tasks(spark):
        if not path_exists(spark, store):
            write_table(fresh, store, [DAY_COLUMN])
            return
        days = [r[0] for r in fresh.select(DAY_COLUMN).distinct().collect()]
        current = spark.read.parquet(store).where(F.col(DAY_COLUMN).isin(days))
        kept = current.join(fresh, _key_match(current, fresh, key), "left_anti")
        merged = materialize(kept.unionByName(fresh.select(*current.columns)), "store-merge")
        write_table(merged, store, [DAY_COLUMN])


def retain(samples: DataFrame, as_of: Column, keep_days: int = 15,
           ts_column: str = "ts") -> DataFrame:
    """Rows with ``as_of - keep_days <= ts <= as_of``. A filter on ``ts``, so it prunes row
    groups of the scan."""
    cutoff = as_of - F.expr(f"INTERVAL {int(keep_days)} DAYS")
    return samples.where((F.col(ts_column) >= cutoff) & (F.col(ts_column) <= as_of))


def replace_rows(rows: DataFrame, store: str, replaced: Column, partition_by: Sequence[str]) -> None:
    """Put ``rows`` in the place of the stored rows for which ``replaced`` holds.

    Only partitions that hold such rows or get new ones are written, from materialized rows; the files
    of all others stay untouched. A partition of which nothing is left becomes an empty file. Every
    partition is complete before and after, so a run that was stopped can simply run again.
    """
    spark, keys = rows.sparkSession, list(partition_by)
    if not path_exists(spark, store):
        write_table(rows, store, keys)
        return
    rows, replaced = materialize(rows, "store-new"), F.coalesce(replaced, F.lit(False))
    current = spark.read.schema(rows.schema).parquet(store)
    partitions = lambda df: {tuple(r) for r in df.select(*keys).distinct().collect()}
    touched = partitions(current.where(replaced)) | partitions(rows)
    if not touched:
        return
    inside = reduce(Column.__or__, [reduce(Column.__and__, [F.col(k) == v for k, v in zip(keys, t)]) for t in touched])
    merged = materialize(current.where(inside & ~replaced).unionByName(rows), "store-merged")
    write_table(merged, store, keys)
    for emptied in touched - partitions(merged):
        folder = "/".join(f"{k}={v}" for k, v in zip(keys, emptied))
        write_table(merged.limit(0).drop(*keys), f"{store}/{folder}")


def apply_retention(spark: SparkSession, store: str, as_of: Column | None = None,
                    keep_days: int = 15, ts_column: str = "ts") -> None:
    """Keep only rows with ``as_of - keep_days <= ts <= as_of`` in the store.

    ``as_of`` defaults to the latest time in the store. Older days are emptied as a whole, and only the
    day in which the kept time begins (or ends) is written again.
    """
    current = spark.read.parquet(store)
    if as_of is None:
        as_of = F.timestamp_micros(F.lit(current.select(F.max(F.unix_micros(ts_column))).first()[0]))
    first = as_of - F.expr(f"INTERVAL {int(keep_days)} DAYS")
    with small_tasks(spark):
        replace_rows(current.limit(0), store, ~F.col(ts_column).between(first, as_of), [DAY_COLUMN])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).drop(DAY_COLUMN)
