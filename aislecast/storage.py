"""Shared storage utilities: checkpoints, working folders and shipping code to executors."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_ARCHIVE = f"{__package__}-tasks.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIP_PACKAGE_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir() or ""
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix=f"{__package__}-")
    if not checkpoint_dir or urlsplit(folder).path not in checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    It is written to a new folder, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it finishes."""
    return configured(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config for the duration of the block.

    Does nothing if the config already has the value, as another thread may be about to restore it.
    """
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists on any Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder rather than a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file to any Hadoop-compatible file system and return its qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toString()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not any(name.endswith(_PACKAGE_ARCHIVE) for name in context.listFiles):
            path = f"{new_work_folder(spark, 'code')}/{_PACKAGE_ARCHIVE}"
            context.addPyFile(write_bytes(spark, path, _build_package_archive()))


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(resources.files(__package__), __package__)]
        while pending:
            entry, name = pending.pop()
            if entry.is_dir():
                pending += [
                    (child, f"{name}/{child.name}") for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
