"""Writers for stored tables: partition replacement, copies, progress logs.

Stored snapshot tables are plain Parquet folders partitioned by their date
column.  Replacing dates uses Spark's own overwrite semantics -- dynamic
partition overwrite for dates that have rows and a static ``INSERT
OVERWRITE ... PARTITION`` from an empty query for dates that must end up
empty -- so the library never deletes files itself.

Jobs that need scratch or working storage take it from the session's
``spark.checkpoint.dir`` (the shared folder a cluster names for lineage cuts);
only when that is unset do they fall back to a folder under the session's
warehouse directory.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Full-copy snapshots repeat every pointer on every date; zstd keeps them small.
COMPRESSION = "zstd"


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` if the session names one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_temporal_marts_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job; never reused, never cleared."""
    return f"{work_root(spark)}/temporal_marts/{label}-{uuid.uuid4().hex[:12]}"


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def copy_table(df: DataFrame, path: str, partition_by: str | None = None, sort_within: list[str] | None = None) -> None:
    """Write ``df`` as a new table at ``path`` (error if it already exists)."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_col: str,
    clear_values: Iterable = (),
    spread_by: list[str] | None = None,
) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    Partitions of ``df`` overwrite the stored ones (dynamic overwrite); every
    other stored partition is untouched.  Values in ``clear_values`` are
    partitions that must end up empty: they are overwritten from an empty
    query, which Spark turns into removing their old rows.  Re-running with
    the same input leaves the table unchanged.

    By default rows are written where they are, with no shuffle: each task
    writes one file per partition value it holds, so a value holding a third
    of all rows is still written by every task that has some of it.  With
    ``spread_by`` the rows are first range-partitioned on ``(partition_col,
    *spread_by)``.  Spark samples the bounds, so each value gets tasks in
    proportion to its rows and most tasks write a single file.  That is worth
    a shuffle when every task holds many small values, such as date ranges
    expanded per key.
    """
    out = df if not spread_by else df.repartitionByRange(partition_col, *spread_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(partition_col)
        .parquet(path)
    )
    clear = list(clear_values)
    if clear:
        clear_partitions(spark, df, path, partition_col, clear)


def clear_partitions(spark: SparkSession, like: DataFrame, path: str, partition_col: str, values: Iterable) -> None:
    """Empty the given partitions of the table at ``path`` through ``INSERT OVERWRITE``."""
    token = uuid.uuid4().hex[:12]
    table = f"_tm_target_{token}"
    empty = f"_tm_empty_{token}"
    data_cols = [f for f in like.schema.fields if f.name != partition_col]
    part_field = next(f for f in like.schema.fields if f.name == partition_col)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {table} ({ddl}, `{partition_col}` {part_field.dataType.simpleString()}) "
        f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    try:
        # An empty local relation of the data columns: it reads nothing, so
        # Spark accepts it as the source of an overwrite of ``path``.
        spark.createDataFrame([], StructType(data_cols)).createOrReplaceTempView(empty)
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = {_sql_literal(value)}) "
                f"SELECT {cols} FROM {empty}"
            )
    finally:
        spark.catalog.dropTempView(empty)
        # Dropping an external table's definition leaves its files in place.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


class ProgressLog:
    """Which chunks of a job's current run are done, kept as a small Parquet table.

    A job writes a chunk, then records it.  After a stop, a restart with the
    same ``job_key`` skips recorded chunks and redoes at most the chunk that
    was in flight -- which is safe because every chunk write is a partition
    replacement.  ``finish`` ends the run: the next call with the same key
    starts afresh, so it picks up whatever has arrived since.
    """

    FINISHED = "finished"

    def __init__(self, spark: SparkSession, job_key: str):
        import hashlib

        self.spark = spark
        digest = hashlib.sha256(job_key.encode("utf-8")).hexdigest()[:24]
        self.path = f"{work_root(spark)}/temporal_marts/progress/{digest}"

    def done(self) -> set[str]:
        try:
            rows = self.spark.read.parquet(self.path).select("chunk", F.unix_micros("done_at").alias("at")).collect()
        except Exception as exc:  # no chunk recorded yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return set()
            raise
        ended = max((r["at"] for r in rows if r.chunk == self.FINISHED), default=-1)
        return {r.chunk for r in rows if r["at"] > ended}

    def finish(self) -> None:
        self.record(self.FINISHED)

    def record(self, chunk: str) -> None:
        (
            self.spark.range(1)
            .select(F.lit(chunk).alias("chunk"), F.current_timestamp().alias("done_at"))
            .write.mode("append")
            .parquet(self.path)
        )


def read_stored(spark: SparkSession, path: str, layout) -> DataFrame:
    """Read a stored table folder with its declared layout (partition columns included)."""
    from temporal_marts.sources.layouts import struct_type

    # Spark lists partition columns last; restore the declared order.
    return spark.read.schema(struct_type(layout)).parquet(path).select(*[n for n, _ in layout])


def stored_dates(spark: SparkSession, path: str, partition_col: str) -> list:
    """Distinct partition values of a stored table, from its file listing.

    Only file paths are read (``inputFiles``), never row data; the list has
    one entry per stored partition.
    """
    import re
    from urllib.parse import unquote

    pattern = re.compile(re.escape(partition_col) + r"=([^/]+)/")
    values = set()
    for f in spark.read.parquet(path).inputFiles():
        m = pattern.search(f)
        if not m:
            continue
        raw = unquote(m.group(1))
        values.add(None if raw == "__HIVE_DEFAULT_PARTITION__" else _dt.date.fromisoformat(raw))
    return sorted(values, key=lambda v: (v is not None, v))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call only)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
