"""Reading command logs and tables with their declared schemas, in batch or as a stream.

A file whose schema differs from the declared one is rejected rather than coerced: the schema of every
file (read from its footer, no data scanned) is compared with the declared one before the typed read, which
then pushes filters and column pruning down to the Parquet scan.  Where there are several files, tasks
read the footers.  Streams say which ``file`` a row came from, so that files which arrive later can
be checked in the micro-batch that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import ArrowInvalid, ArrowNotImplementedError, RecordBatch
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, StructType

from keyfold import schemas


_FOUND = pa.schema([("path", pa.string()), ("stored", pa.string())])


class SchemaMismatch(ValueError):
    """Stored data does not have the declared schema."""


def _shape(t: DataType):
    """Field names and types, ignoring nullability (stored files mark every field nullable)."""
    if isinstance(t, StructType):
        return tuple((f.name, _shape(f.dataType)) for f in t.fields)
    return t.simpleString()


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(f"{what}: stored schema {found.simpleString()} is not {declared.simpleString()}")


def check_files(spark: SparkSession, files: list[str], declared: StructType) -> None:
    """Raise ``SchemaMismatch`` if any of these Parquet files hasn't the declared schema."""
    shape = _shape(declared)

    def look(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                try:
                    files_there, name = FileSystem.from_uri(path)
                    with files_there.open_input_file(name) as file:
                        stored = from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True)
                    if _shape(stored) != shape:
                        found.append({"path": path, "stored": stored.simpleString()})
                except (ArrowInvalid, ArrowNotImplementedError):  # a kind of store that only Spark can read
                    found.append({"path": path, "stored": None})
            yield RecordBatch.from_pylist(found, schema=_FOUND)

    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(max(1, min(len(files) // 100, 1000)))
    for row in listed.mapInArrow(look, "path string, stored string").toLocalIterator():
        if row["stored"] is not None:
            raise SchemaMismatch(f"{row['path']}: stored schema {row['stored']} is not {declared.simpleString()}")
        check_schema(spark.read.parquet(row["path"]).schema, declared, row["path"])


def read_declared(spark: SparkSession, path: str, declared: StructType, fmt: str = "parquet") -> DataFrame:
    """Batch read of ``path`` with ``declared``; raises ``SchemaMismatch`` for other stored schemas."""
    _check_stored(spark, path, declared, fmt)
    return spark.read.format(fmt).schema(declared).load(path)


def _check_stored(spark: SparkSession, path: str, declared: StructType, fmt: str) -> None:
    stored = spark.read.format(fmt).load(path)
    check_schema(stored.schema, declared, path)
    files = stored.inputFiles() if fmt == "parquet" else []
    if len(files) > 1:  # the schema above is that of one file
        check_files(spark, files, declared)


def stream_declared(spark: SparkSession, path: str, declared: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """The same reader as a stream: a file source with the declared schema, and the ``file`` of each row.

    Existing files are checked against the declared schema when the stream is defined.
    """
    try:
        _check_stored(spark, path, declared, fmt)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # an empty folder has no schema yet
            raise
    # However long a stream was stopped, files that arrived meanwhile count.
    reader = spark.readStream.format(fmt).schema(declared).option("maxFileAge", "36500d")
    for k, v in options.items():
        reader = reader.option(k, v)
    if _is_file(spark, path):
        # a file source watches folders: watch the file's folder, matching only this file
        parent, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("basePath", parent).load(f"{parent}/{name[:-1]}[{name[-1]}]")
    else:
        stream = reader.load(path)
    return stream.select("*", F.col("_metadata.file_path").alias("file"))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_commands(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The ``<entity>_commands`` log: ``seq, ts, key, value``."""
    return read_declared(spark, table_path(data_dir, f"{entity}_commands"), schemas.command_log(schemas.ENTITY_VALUE[entity]))


PRIOR_TABLE = {"brand": "prior_brands", "category": "prior_categories", "product": "prior_products"}


def read_prior(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The table of ``entity`` as it stood before the logs: ``key, value``."""
    return read_declared(spark, table_path(data_dir, PRIOR_TABLE[entity]), schemas.keyed_table(schemas.ENTITY_VALUE[entity]))


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "raw_records"), schemas.RAW_RECORDS)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "catalog_uploads"), schemas.CATALOG_UPLOADS)
