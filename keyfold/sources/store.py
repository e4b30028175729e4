"""Where a catalog deployment keeps its datasets, and how they are written idempotently.

A store is a folder on the shared file system.  By default it lies under the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset (a local session) a folder
is created for it.  Layout::

    <root>/changelog/<entity>/batch_id=<n>/   append-only changelog, one folder per batch
    <root>/tables/<entity>/version=<n>/       keyed snapshot of the table after batch n
    <root>/quarantine/<name>/batch_id=<n>/    rejected input with a reason
    <root>/audit/batch-<n>/                   decisions on the commands of batch n, if it was audited
    <root>/dropped/batch-<n>/                 product commands it dropped for want of a brand or category
    <root>/work/<name>/                       intermediate results that cut lineage
    <root>/merged/<entity>/batch-<n>/         parts of tables that batches are merged into
    <root>/commits/<n>.json                   which of those parts are current after batch n

Writing batch n always replaces ``batch_id=<n>`` as a whole, so a retried batch leaves exactly
one copy of its rows, and readers of a dataset see every batch once.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


#: Datasets of a store are written once, and kept or read several times.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets a temporary folder."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not d:
        # a local session without a configured folder; later calls find it as the checkpoint dir
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyfold-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class Store:
    """Datasets of one catalog deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._intermediate: set[str] = set()

    @classmethod
    def new_run(cls, spark: SparkSession, name: str) -> Store:
        """A fresh store for one run of a job, under the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/keyfold/{name}/{uuid.uuid4().hex}")

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, name: str) -> Store:
        """The store in ``folder``, which may have been in use before; without a folder, a fresh one."""
        return cls(spark, folder) if folder else cls.new_run(spark, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # changelogs -----------------------------------------------------------------------------
    def append_changelog(self, entity: str, log: DataFrame, batch_id: int = 0) -> None:
        """Write one batch of a changelog; rewriting the same batch replaces it."""
        log.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path("changelog", entity, f"batch_id={batch_id}"))

    def changelog_batch(self, entity: str, batch_id: int) -> DataFrame:
        """One batch of an entity's changelog, as it was written."""
        return self.spark.read.parquet(self.path("changelog", entity, f"batch_id={batch_id}"))

    def changelog(self, entity: str) -> DataFrame | None:
        """Every batch of an entity's changelog, with its ``batch_id``; None before the first."""
        p = self.path("changelog", entity)
        if not _children(self.spark, p):
            return None
        return self.spark.read.parquet(p)

    # tables ---------------------------------------------------------------------------------
    def write_table(self, entity: str, table: DataFrame, version: int = 0) -> DataFrame:
        p = self.path("tables", entity, f"version={version}")
        table.write.mode("overwrite").option("compression", COMPRESSION).parquet(p)
        return self.spark.read.parquet(p)

    def table_versions(self, entity: str) -> list[int]:
        """Versions that are written in full."""
        return sorted(int(n.split("=", 1)[1]) for n in self.finished("tables", entity) if n.startswith("version="))

    def table(self, entity: str, version: int | None = None) -> DataFrame | None:
        versions = self.table_versions(entity)
        if version is None:
            if not versions:
                return None
            version = versions[-1]
        return self.spark.read.parquet(self.path("tables", entity, f"version={version}"))

    # quarantine and intermediate results ----------------------------------------------------
    def quarantine(self, name: str, rows: DataFrame, batch_id: int = 0) -> DataFrame:
        p = self.path("quarantine", name, f"batch_id={batch_id}")
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(p)
        return self.spark.read.parquet(p)

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back: cuts lineage and lets several consumers share one result."""
        p = self.path("work", name)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(p)
        self._intermediate.add(name)
        return self.spark.read.parquet(p)

    def discard(self, *names: str) -> None:
        """Delete results that this object materialized, once what was made of them is written."""
        for name in self._intermediate.intersection(names):
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path("work", name))
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
            self._intermediate.remove(name)

    def children(self, *parts: str) -> list[str]:
        """Names of the folders in a folder; none if it doesn't exist."""
        return _children(self.spark, self.path(*parts))

    def finished(self, *parts: str) -> list[str]:
        """Names of the datasets in a folder that were written to the end."""
        return [c for c in self.children(*parts) if self.exists(*parts, c, "_SUCCESS")]

    def exists(self, *parts: str) -> bool:
        return _exists(self.spark, self.path(*parts))

    # small files ----------------------------------------------------------------------------
    def _file(self, *parts: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def files(self, *parts: str) -> list[str]:
        """Names of the files in a folder; none if it doesn't exist."""
        p, fs = self._file(*parts)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []

    def read_text(self, *parts: str) -> str:
        p, fs = self._file(*parts)
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def put_text(self, text: str, *parts: str) -> bool:
        """Write a file that readers see whole or not at all; False if there is one of that name already."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        target, fs = self._file(*parts)
        draft, _ = self._file(*parts[:-1], f".{parts[-1]}.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(text.encode("utf-8"))
        stream.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            files.rename(draft, target, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError:
            fs.delete(draft, False)
            if fs.exists(target):
                return False
            raise
        return True

    def move(self, source: tuple[str, ...], target: tuple[str, ...]) -> None:
        """Give a folder of this store, made by it, another place in it."""
        (old, fs), (new, _) = self._file(*source), self._file(*target)
        fs.mkdirs(new.getParent())
        if not fs.rename(old, new):
            raise OSError(f"{old} could not be moved to {new}")

    def write_marker(self, name: str) -> None:
        self.spark.createDataFrame([(name,)], "done string").write.mode("overwrite").parquet(self.path("markers", name))

    def has_marker(self, name: str) -> bool:
        return _exists(self.spark, self.path("markers", name, "_SUCCESS"))
