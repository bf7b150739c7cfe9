"""The warehouse's own tables: Spark's partitioned Parquet, one folder per full build.

A full build writes a new ``run=<id>`` folder and leaves the older ones alone; readers take the newest one
that Spark committed. An update by key goes into the newest folder: Spark replaces the partitions that the
batch touches (dynamic partition overwrite) and no other. One writer per table at a time is assumed. What
is written has been materialised before, and an update that was cut short can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.session import cut_lineage


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def new_run_id() -> str:
    """A sortable id for one write: its own UTC time to the microsecond plus a random suffix.

    The time is that of the write, not of the data, so a batch of older data written later is the newer version.
    """
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:12]}"


def latest_version_path(spark: SparkSession, root: str, name: str | None = None) -> str | None:
    """Folder of the newest committed build of a table, or None."""
    root = f"{root.rstrip('/')}/{name}" if name else root.rstrip("/")
    if not path_exists(spark, root):
        return None
    jpath, fs = _fs(spark, root)
    runs = sorted((s.getPath().getName() for s in fs.listStatus(jpath) if s.getPath().getName().startswith("run=")), reverse=True)
    return next((f"{root}/{run}" for run in runs if path_exists(spark, f"{root}/{run}/_SUCCESS")), None)


def write_version(df: DataFrame, root: str, parts: list[str] | None = None, compression: str = "zstd") -> str:
    """Write a complete new build of a table under ``root``; returns its folder."""
    path = f"{root.rstrip('/')}/run={new_run_id()}"
    _writer(df, parts, compression).mode("errorifexists").parquet(path)
    return path


def _writer(df: DataFrame, parts: list[str] | None, compression: str):
    """Rows of a partition meet in a few tasks, those of a large one in more, so files stay few."""
    if not parts:
        return df.write.option("compression", compression)
    return df.hint("rebalance", *[F.col(p) for p in parts]).write.option("compression", compression).partitionBy(*parts)


def read_version(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed build of a table, or None."""
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:  # built from no rows, so without a file to take the schema from
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def rebuilt(df: DataFrame, root: str, parts: list[str] | None = None) -> DataFrame:
    """A table written anew and read back, with the columns and types it was written with."""
    path = write_version(df, root, parts)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def touched_partitions(batch: DataFrame, parts: list[str]) -> list[tuple]:
    """The partition values a batch writes to: a partition list, small next to the rows."""
    return [tuple(r) for r in batch.select(*parts).distinct().collect()]


def partition_filter(parts: list[str], values: list[tuple]) -> Column:
    """A predicate selecting exactly ``values`` of ``parts``: one set look-up, however many there are.

    It needs partition columns only, so scans prune folders with it.
    """
    null = "\x00"
    folder = F.concat_ws("/", *[F.coalesce(F.col(p).cast("string"), F.lit(null)) for p in parts])
    return folder.isin(["/".join(null if x is None else str(x) for x in v) for v in values])


def read_partitioned(spark: SparkSession, root: str, schema: str | None = None,
                     parts: list[str] | None = None, only: list[tuple] | None = None) -> DataFrame | None:
    """A partitioned table, or only those of its partitions whose values are listed; None before its first write."""
    df = read_version(spark, root, schema)
    return df if df is None or only is None else df.where(partition_filter(parts, only))


def merge_partitions(batch: DataFrame, root: str, parts: list[str], key: list[str],
                     replace_all: bool = False, compression: str = "zstd") -> None:
    """Upsert ``batch`` into the table at ``root``, partitioned by ``parts``.

    In each partition the batch touches, stored rows whose ``key`` appears in the batch are replaced and the
    others kept; no other partition is written. Stored rows take the batch's columns: one that they lack is null,
    one that the batch lacks goes. With ``replace_all`` the table is built anew from the batch. A rerun with
    the same batch leaves the table's contents as they were.
    """
    spark = batch.sparkSession
    current = None if replace_all else latest_version_path(spark, root)
    if current is None:
        write_version(batch, root, parts, compression)
        return
    batch = cut_lineage(batch)
    stored = spark.read.schema(batch.schema).parquet(current).where(partition_filter(parts, touched_partitions(batch, parts)))
    kept = stored.join(batch.select(*key).distinct(), key, "left_anti").select(*batch.columns)
    overwrite_partitions(batch.unionByName(cut_lineage(kept)), root, parts, compression)


def overwrite_partitions(rows: DataFrame, root: str, parts: list[str], compression: str = "zstd") -> None:
    """Let each partition that ``rows`` fall into hold them and nothing else; the others stay.

    Nothing may still be read from the folders about to be replaced: rows that come from the table must have been stored.
    """
    current = latest_version_path(rows.sparkSession, root)
    _writer(rows, parts, compression).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(current)


def replace_partitions(rows: DataFrame, root: str, parts: list[str], values: list[tuple]) -> None:
    """Let the partitions with these values hold ``rows`` and nothing else; the others stay.

    Spark's overwrite can't empty a partition. If one is left without rows, the table is built anew.
    """
    spark, current, rows = rows.sparkSession, latest_version_path(rows.sparkSession, root), cut_lineage(rows)
    if current is not None and set(values) <= set(touched_partitions(rows, parts)):
        overwrite_partitions(rows, root, parts)
        return
    if current is not None:
        others = spark.read.schema(rows.schema).parquet(current).where(~partition_filter(parts, values))
        rows = rows.unionByName(others.select(*rows.columns))
    write_version(rows, root, parts)


def compact_partitions(spark: SparkSession, root: str, parts: list[str], rows_per_file: int = 5_000_000) -> int:
    """Pack the files of each partition into as few as its rows need; returns how many partitions were written.

    Partitions that have no more files than that stay untouched, so a second run writes nothing. Rows are counted
    from the files' footers. Spark removes a partition's old files once its new ones are complete.
    """
    path = latest_version_path(spark, root)
    if path is None:
        return 0
    table = spark.read.parquet(path)
    counts = table.groupBy(*parts, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy(*parts).agg(F.count(F.lit(1)).alias("files"), F.ceil(F.sum("n") / rows_per_file).cast("int").alias("_need"))
    loose = cut_lineage(counts.where("files > _need").drop("files"))
    todo, files = loose.count(), loose.agg(F.sum("_need")).first()[0]
    if not todo:
        return 0
    same = [table[p].eqNullSafe(loose[p]) for p in parts]
    rows = table.where(partition_filter(parts, touched_partitions(loose, parts))).join(F.broadcast(loose), same)
    rows = rows.select(*[table[c] for c in table.columns], F.pmod(F.xxhash64(*[table[c] for c in table.columns]), "_need").alias("_file"))
    packed = cut_lineage(rows.repartition(files, *parts, "_file").drop("_file"))
    (packed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*parts).parquet(path))
    return todo


def with_run_time(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    return df.withColumn("run_time", F.lit(run_time).cast("timestamp"))


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None,
            parts: list[str] | None = None) -> DataFrame:
    """Expose a dataset: ``view`` registers a temporary view named ``name``; ``table`` writes a
    new version of the Parquet table under ``path`` and registers a view over what was written."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or path is None:
        raise ValueError("kind is 'view', or 'table' with a path")
    written = rebuilt(df, path, parts)
    written.createOrReplaceTempView(name)
    return written
