"""Layered Parquet tables: raw, curated and delivery folders under one root.

A table is a folder at ``<root>/<layer>/<name>``. Raw logs are appended to.
Derived tables are replaced in full or by partition, and every replacement is
a version of its own that takes effect only when its marker is renamed into
place: a write that stops midway leaves the table as it was, and readers never
see a mix. A version that replaces partitions holds just those; the others
are read from the versions before it. Superseded versions stay on disk, so
running readers are safe; delete them by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and modification time in milliseconds of every empty file below ``folder``."""
    hpath, fs = _hadoop_path(spark, folder)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and not name.startswith(("_", ".")):
            found.append((status.getPath().toUri().toString(), status.getModificationTime()))
    return found


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution split partitions holding a
    large share of the rows and merge small ones, so each date is written as
    a few files of the advisory size rather than one file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


class Warehouse:
    """Tables of the three layers under ``root``."""

    LAYERS = ("raw", "curated", "delivery")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in self.LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        path = self.path(layer, name)
        if layer == "raw":
            return path_exists(self.spark, path)
        return current_version(self.spark, path) is not None

    def _current_folders(self, path: str) -> dict[str, str]:
        """The folders that make up the table now, by partition; one under ``""`` if it has none.

        The marker of the newest version lists them, so however many versions a
        table has had, a read looks at one.
        """
        version = current_version(self.spark, path)
        if version is None:
            return {}
        marker, fs = _hadoop_path(self.spark, f"{path}/_COMMITTED-{version}")
        stream = fs.open(marker)
        listed = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return dict(line.split("\t") for line in listed.splitlines())

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        path = self.path(layer, name)
        folders = [f"{path}/{folder}" for folder in self._current_folders(path).values()] if layer != "raw" else []
        return reader.option("basePath", path).parquet(*folders).drop("_version") if folders else reader.parquet(path)

    def write_version(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), whole: bool = True, write=None, replaced: Sequence = ()) -> None:
        """Write ``df`` as a new version and commit it; ``write(df, path)`` may do the writing.

        Values of the partition column in ``replaced`` lose their stored rows even where ``df`` has none.
        """
        path = self.path(layer, name)
        number = int((current_version(self.spark, path) or "0").split("-")[0]) + 1
        version = f"{number:010d}-{uuid.uuid4().hex[:8]}-{'all' if whole else 'part'}"
        target = f"{path}/_version={version}"
        if write is None:
            writer = _rebalanced(df, partition_by).write
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet(target)
        else:
            write(df, target)
        hpath, fs = _hadoop_path(self.spark, target)
        names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
        written = {n: f"_version={version}/{n}" for n in names if "=" in n} or {"": f"_version={version}"}
        if partition_by and "" in written:
            df.limit(0).write.mode("append").parquet(target)  # no rows, no partitions: keep the columns
        emptied = {f"{column}={value}" for column in partition_by for value in replaced}
        kept = {} if whole else {n: folder for n, folder in self._current_folders(path).items() if n not in emptied}
        current = kept | written
        if len(current) > 1:
            current.pop("", None)  # an empty version of a partitioned table
        publish_pointer(self.spark, path, version, "\n".join("\t".join(entry) for entry in current.items()))

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the full new content of a table and return it read back."""
        self.write_version(df, layer, name, partition_by)
        return self.read(layer, name, df.schema).select(*df.columns)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str], replaced: Sequence = ()) -> None:
        """Replace only the partitions present in ``df`` or named in ``replaced``; other partitions are kept."""
        self.write_version(df, layer, name, partition_by, whole=False, replaced=replaced)

    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = _rebalanced(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))


def publish_pointer(spark: SparkSession, table_path: str, version: str, content: str = "") -> None:
    """Commit ``version`` of a versioned table after its files are written; its marker holds ``content``.

    Each version gets its own marker ``_COMMITTED-<version>``, created under a
    temporary name and renamed into place. Readers take the greatest
    committed version, so they see the old or the new version, never a mix,
    and no marker is ever overwritten.
    """
    jvm = spark.sparkContext._jvm
    marker, fs = _hadoop_path(spark, f"{table_path}/_COMMITTED-{version}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_path}/_tmp-COMMITTED-{version}")
    stream = fs.create(tmp, False)
    stream.write(bytearray(content.encode()))
    stream.close()
    if not fs.rename(tmp, marker):
        raise RuntimeError(f"could not commit {version} under {table_path}")


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """All committed versions of a versioned table, in ascending order."""
    root, fs = _hadoop_path(spark, table_path)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return sorted(n.removeprefix("_COMMITTED-") for n in names if n.startswith("_COMMITTED-"))


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The greatest committed version of a versioned table, or None."""
    return max(committed_versions(spark, table_path), default=None)


def read_versioned(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The current version of a versioned table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.schema(schema).parquet(f"{table_path}/{version}")


def distinct_dates(df: DataFrame, column: str = "dt") -> list:
    """The distinct values of a date column, for pruning partitioned tables.

    Only the dates a batch touches reach the driver: at most a few per
    landing or merge, one value each.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
