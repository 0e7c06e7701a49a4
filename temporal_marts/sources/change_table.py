"""A stored table kept up to date by small change files, with compaction.

A change holds all current rows of the keys that it touches and nothing else,
so a late row costs as much as its own key, however large the table is.
Readers take each key's rows from its newest change.  From time to time the
current rows are written as a new base, which lets readers skip every change
up to it.  Changes and bases are written once and never altered, so readers
are not disturbed; files that a newer base replaces may be expired by the
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from temporal_marts.sources import sinks

VERSION = "_version"


class ChangeTable:
    """Changes are numbered upwards from 0; repeating one replaces it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys

    def _read(self, folder: str, version: str) -> DataFrame:
        fields = StructType([*self.schema.fields]).add(version, IntegerType())
        if not sinks.path_exists(self.spark, f"{self.path}/{folder}"):
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).parquet(f"{self.path}/{folder}")

    def record(self, rows: DataFrame, version: int) -> None:
        """Store all current rows of some keys as change number ``version``."""
        stamped = rows.select(*self.schema.names, F.lit(version).alias(VERSION))
        sinks.replace_partitions(self.spark, stamped, f"{self.path}/changes", VERSION)

    def change(self, version: int) -> DataFrame:
        return self._read("changes", VERSION).where(F.col(VERSION) == version).select(*self.schema.names)

    def _base(self) -> int:
        """The last change that the newest complete base includes, or -1."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/bases/through=*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in files), default=-1)

    def current(self) -> DataFrame:
        """Each key's rows as of its newest change."""
        through = self._base()
        changes = self._read("changes", VERSION).where(F.col(VERSION) > through)
        newest = changes.groupBy(*self.keys).agg(F.max(VERSION).alias(VERSION))
        rows = changes.join(newest, [*self.keys, VERSION], "left_semi").select(*self.schema.names)
        if through < 0:
            return rows
        base = self.spark.read.schema(self.schema).parquet(f"{self.path}/bases/through={through}")
        return rows.unionByName(base.join(newest, self.keys, "left_anti"))

    def compact(self, version: int) -> None:
        """Write the current rows, up to change number ``version``, as the new base."""
        if self._base() < version:
            # Overwrites only what a stopped compaction of the same change left.
            self.current().write.mode("overwrite").parquet(f"{self.path}/bases/through={version}")
