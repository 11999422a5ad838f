"""Tables and files that a job keeps in the folder all executors share."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from daybook.session import run_dir


LIBRARY = str(Path(__file__).parents[2])
BATCH, ROWS, USUAL = "spark.sql.execution.arrow.maxRecordsPerBatch", "2000", "10000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``.

    Python workers are told where this library lies, which is enough on one machine or
    with a shared installation; elsewhere, install it or ship it with ``--py-files``.
    Unless the session says otherwise, texts go to them in batches of ROWS rows, as Spark's
    USUAL number of whole texts takes hundreds of megabytes in every worker.
    """
    if spark.conf.get(BATCH) == USUAL:
        spark.conf.set(BATCH, ROWS)
    paths = spark.sparkContext.environment
    if LIBRARY not in paths.get("PYTHONPATH", "").split(":"):
        paths["PYTHONPATH"] = ":".join(filter(None, [paths.get("PYTHONPATH"), LIBRARY]))
    return spark.read.parquet(f"{root}/{name}.parquet")


def keep(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This computes ``df`` once, cuts its lineage, and survives the loss of executors.
    """
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address as Spark writes it; Arrow knows ``s3a`` and ``s3n`` as ``s3``."""
    scheme, mark, path = address.partition("://")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}{mark}{path}")


def file_writer(folder: str, suffix: str):
    """A new, uniquely named file in ``folder``, and its address.

    A task that runs twice writes two files; only the address that the finished task
    returns is ever read.
    """
    store, path = file_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{suffix}"
    return store.open_output_stream(f"{path}/{name}"), f"{folder}/{name}"


def file_buffer(address: str) -> pa.Buffer:
    """The content of a shared file: memory-mapped where it is local, else read."""
    store, path = file_store(address)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as f:
        return f.read_buffer()
