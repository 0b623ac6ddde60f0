"""Utilities for the cluster's shared storage, using the same Hadoop file systems as Spark."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from brackish.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default, Spark launches one task per input path just to list it.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_PATHS_PER_TASK = 250
_LISTING_LOCK = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders the caller created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file the caller has just written, failing if the target already exists."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"another job has written {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def escaped(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters."""
    return escaped(unquote(uri))


def input_uris(frame: DataFrame) -> list[str]:
    """Return a DataFrame's input file URIs in the same format as `_metadata.file_path`."""
    return [uri.replace(":///", ":/", 1) for uri in frame.inputFiles()]


def scan(
    spark: SparkSession, paths: Sequence[str], source: str, **options: str
) -> DataFrame:
    """Recursively read any number of paths, limiting the number of file listing tasks."""
    num_tasks = max(
        len(paths) // _PATHS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    with _LISTING_LOCK, session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: str(num_tasks)}
    ):
        return spark.read.option("recursiveFileLookup", True).load(
            [*paths], source, **options
        )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of every file under `paths` without reading it."""
    files_df = scan(spark, [*paths], "binaryFile")
    digest = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results that all executors can access.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local sessions fall back to the
    system temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/brackish-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(
    frame: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, so that it survives executor loss.

    This truncates lineage like `DataFrame.checkpoint`, but also gives Spark the actual size for
    planning broadcast joins. A checkpoint keeps the size estimate, which every join inflates.
    The `partition_by` columns come last, and filters on them use partition pruning.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and an aggregate metric computed in the same pass."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
