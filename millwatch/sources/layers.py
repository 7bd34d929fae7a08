"""Stored layers: date-partitioned Parquet datasets and whole-table snapshots.

Writes replace only the dates present in what is written (dynamic partition
overwrite), so a rerun never disturbs other days.  Rows are counted by date and
dealt out before the write: a busy date is shared by several tasks and small ones
by one, so each task writes few files and what it sorts does not grow with the
table.  Counts come from the footers of the files written.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwatch.model import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA

# Rows that one task sorts and writes on average, each taking less than 200 bytes
# of its memory.
ROWS_PER_TASK = 1_000_000


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write timestamps as Parquet TIMESTAMP_MICROS while the block runs.

    Unlike the legacy INT96 encoding, it keeps min/max statistics, so a
    later filter on ``time`` skips row groups.
    """
    key = "spark.sql.parquet.outputTimestampType"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_dates(
    df: DataFrame, path: str, partition: str = "date", whole: bool = True, like: DataFrame | None = None
) -> None:
    """Write ``df`` partitioned by ``partition``, replacing everything in ``path``
    or, unless ``whole``, only the partitions that ``df`` contains.

    Within each task rows are sorted by date, tag and time, so each file
    holds a tag's readings together and its statistics let tag and time
    filters skip row groups.

    The rows of each partition are counted first.  Where ``df`` is costly to
    compute, ``like`` names rows with about as many in each partition to count instead.
    """
    order = [partition] + [c for c in ("tag", "time") if c in df.columns]
    with micros_timestamps(df.sparkSession):
        (
            _deal_out(df, partition, df if like is None else like)
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .partitionBy(partition)
            .parquet(path)
        )


def _deal_out(df: DataFrame, partition: str, like: DataFrame) -> DataFrame:
    """``df`` dealt out to tasks of about ``ROWS_PER_TASK`` rows, each of few partitions.

    The partitions, laid end to end, are cut into equal stretches, one for each
    task; a row's place within its partition is drawn by hash.  Copies that come
    from different tasks are drawn apart.  Few rows are left to Spark.
    """
    counts = like.groupBy(partition).agg(F.count(F.lit(1)).alias("rows")).collect()
    total = sum(r["rows"] for r in counts)
    tasks = -(-total // ROWS_PER_TASK)
    if tasks <= 1:
        return df.hint("rebalance", partition)
    places, start = [], 0
    for r in sorted(counts, key=lambda r: (r[partition] is not None, r[partition])):
        places.append((r[partition], start * tasks / total, r["rows"] * tasks / total))
        start += r["rows"]
    schema = T.StructType([T.StructField("_in", df.schema[partition].dataType)]).add("_start", "double").add("_length", "double")
    table = F.broadcast(df.sparkSession.createDataFrame(places, schema))
    drawn = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(2**30)) / F.lit(2.0**30)
    task = F.floor(F.col("_start") + drawn * F.col("_length")).cast("int")
    placed = df.join(table, df[partition].eqNullSafe(table["_in"]), "left").select(*df.columns, task.alias("_task"))
    return placed.repartitionById(tasks, "_task").drop("_task")


def write_by_date(df: DataFrame, path: str, partition: str = "date", like: DataFrame | None = None) -> int:
    """Write ``df``, replacing only the partitions it contains;
    returns the number of rows in their files.  ``like`` is that of ``write_dates``.

    The partitions are noted during the write.  A task that runs twice notes the
    same ones again, so a lost executor does not change the count.
    """
    obs = Observation()
    noted = df.observe(obs, F.collect_set(partition).alias("written"))
    write_dates(noted, path, partition, whole=False, like=df if like is None else like)
    written = obs.get["written"]
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(partition).isin(written)).count() if written else 0


def append_once(spark: SparkSession, df: DataFrame, path: str, staging: str) -> None:
    """Append ``df`` (with a ``date``) to a layer exactly once, however often the
    call is repeated with the same ``staging`` folder.

    The rows are first written there whole, then each file is moved to its date.
    A repeated call finds the finished folder and moves only what is left.  The
    layer stays a plain folder of files, which any job may read or rewrite.
    """
    if df.isEmpty():
        return
    if not layer_exists(spark, f"{staging}/_SUCCESS"):
        write_dates(df, staging)
    fs, source = _fs(spark, staging)
    for folder in fs.listStatus(source):
        if not folder.isDirectory():
            continue
        target = f"{path}/{folder.getPath().getName()}"
        fs.mkdirs(_fs(spark, target)[1])
        for file in fs.listStatus(folder.getPath()):
            if not fs.rename(file.getPath(), _fs(spark, f"{target}/{file.getPath().getName()}")[1]):
                raise OSError(f"cannot move {file.getPath()} to {target}")


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned layer with an explicit schema; ``date`` comes
    back from the folder names.  A layer that was never written has no rows."""
    if not layer_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, BRONZE_SCHEMA)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, SILVER_SCHEMA)


def count_rows(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Row count of a stored layer (Parquet footers answer it)."""
    return read_layer(spark, path, schema).count()


def layer_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path``; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def version_name() -> str:
    """A name of its own for a new version; names sort by the time they were given."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Store ``df`` as a new version of a table; returns the version folder.

    Each write goes to a fresh version folder named by its start time.  A
    version becomes visible only once Spark has committed it (its
    ``_SUCCESS`` marker exists), and readers take the newest committed
    version, so they see either the old or the new table, never a mix.
    Earlier versions are left in place for readers still using them.
    """
    version = f"{table_dir}/{version_name()}"
    with micros_timestamps(spark):
        df.write.mode("errorifexists").parquet(version)
    return version


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of ``table_dir``, or None."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v-") and fs.exists(_fs(spark, f"{table_dir}/{name}/_SUCCESS")[1]):
            return f"{table_dir}/{name}"
    return None


def read_gold(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current gold table; an empty one when nothing was committed yet."""
    version = current_snapshot(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], GOLD_SCHEMA)
    return spark.read.schema(GOLD_SCHEMA).parquet(version)
