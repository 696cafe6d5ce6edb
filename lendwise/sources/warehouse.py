"""The warehouse: Parquet tables in a shared folder, with the write modes the
jobs need (replace, append, write once, replay-safe batch partitions) and a
key check that refuses to rebuild a table whose primary key is violated.

A table's folder holds its versions.  A write that replaces the table fills a
new version, and then creates an empty file that names it; readers take the
newest version named this way.  So a write that stops midway changes nothing,
and a table can be replaced by a result that is computed from it."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.session import run_folder

# Name of the partition column of tables filled per micro-batch.
BATCH_COLUMN = "load_batch"
_CURRENT = "_current"


class KeyViolation(ValueError):
    """A keyed table was about to be rebuilt with null or repeated keys."""


class Warehouse:
    """Tables of one warehouse below a root folder (one sub-folder per table)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse below the session's shared folder."""
        return cls(spark, run_folder(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def scratch(self, name: str) -> str:
        """A folder for intermediate data of this warehouse's jobs."""
        return f"{self.root}/_scratch/{name}"

    def _files(self, path: str):
        """The path and its file system, whichever store it is in."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _commits(self, table: str) -> list[str]:
        folder, files = self._files(f"{self.path(table)}/{_CURRENT}")
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []

    def location(self, table: str) -> str | None:
        """The folder of the table's current version; None if there is no such table."""
        commits = self._commits(table)
        named = [c.split(".")[1] for c in commits if "." in c]
        return f"{self.path(table)}/{named[-1]}" if named else None

    def _new_version(self, table: str) -> str:
        return f"{self.path(table)}/{uuid.uuid4().hex[:12]}"

    def _commit(self, table: str, version: str) -> None:
        """Makes ``version`` the current one; fails if another writer was faster.

        Of the versions that this object has written, the one before stays for
        results that still read it; older ones are removed.
        """
        commits = self._commits(table)
        turn = f"{int(commits[-1].split('.')[0]) + 1 if commits else 0:010}"
        for name in (turn, f"{turn}.{version.rsplit('/', 1)[1]}"):  # only one writer can take a turn
            mark, files = self._files(f"{self.path(table)}/{_CURRENT}/{name}")
            if not files.createNewFile(mark):
                raise RuntimeError(f"{table} was replaced by another job at the same time")
        made = self._made.setdefault(table, [])
        made.append(version)
        while len(made) > 2:
            folder, files = self._files(made.pop(0))
            files.delete(folder, True)

    def exists(self, table: str) -> bool:
        try:
            return self.location(table) is not None and bool(self.read_batches(table).schema)
        except AnalysisException:  # only empty batches have been written
            return False

    def read(self, table: str) -> DataFrame:
        df = self.read_batches(table)
        return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df

    def ensure_table(self, table: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless it exists; True if created."""
        return self.write_once(self.spark.createDataFrame([], schema), table)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the table's contents with ``df``, which may read the table, and return the table."""
        version = self._new_version(table)
        df.write.parquet(version)
        self._commit(table, version)
        return self.read(table)

    def add(self, df: DataFrame, table: str) -> None:
        """Add ``df`` to the table, creating it on the first write, without opening the table."""
        version = self.location(table)
        if version is None:
            self.replace(df, table)
        else:
            df.write.mode("append").parquet(version)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add ``df`` to the table, creating it on the first write, and return the table."""
        self.add(df, table)
        return self.read(table)

    def write_once(self, df: DataFrame, table: str) -> bool:
        """Write ``df`` only if the table is absent; True if it was written."""
        if self.exists(table):
            return False
        self.replace(df, table)
        return True

    def put_batch(self, df: DataFrame, table: str, batch: str | int) -> None:
        """Write one load batch into its own partition, replacing that partition
        only, so that replaying a batch writes the same rows again instead of
        adding them twice."""
        current = self.location(table)
        version = current or self._new_version(table)
        (df.withColumn(BATCH_COLUMN, F.lit(batch))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN)
         .parquet(version))
        if current is None:
            self._commit(table, version)

    def read_batches(self, table: str) -> DataFrame:
        """The table with its batch partition column."""
        version = self.location(table)
        if version is None:
            raise LookupError(f"there is no table {table} in {self.root}")
        return self.spark.read.parquet(version)

    def rebuild(self, df: DataFrame, table: str, key: list[str]) -> DataFrame:
        """Replace a keyed table, refusing null or repeated keys."""
        bad = key_violations(df, key)
        sample = bad.limit(5).collect()
        if sample:
            raise KeyViolation(f"{table}: key {key} violated, e.g. {sample}")
        return self.replace(df, table)


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are null (in any key column) or held by several rows."""
    any_null = None
    for k in key:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(any_null | (F.col("n_rows") > 1))
