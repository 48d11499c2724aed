"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from triplake.session import materialize, get_scratch_root

Materializer = Callable[[DataFrame], DataFrame]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, missing_ok: bool = False) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if missing_ok and not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def find_first_file(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return the path and size of ``path`` if it is a file, or of the first data file under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return path, status.getLen()
    names = list_names(spark, path)
    if not names:
        raise FileNotFoundError(f"{path} holds no data file")
    return find_first_file(spark, f"{path}/{names[0]}")


def get_uri_path(spark: SparkSession, path: str) -> str:
    """The absolute path as it is spelt inside ``_metadata.file_path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    stream_reader = _get_jvm_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
    with closing(
        _get_jvm_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        return (reader.readLine() or "").removeprefix("\ufeff")


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class UniqueDirectory:
    """A uniquely named directory. These are the only directories that are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory path in the shared scratch space and delete it on exit."""
    temp_dir = UniqueDirectory(spark, get_scratch_root(spark))
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared scratch space; clean up on exit."""
    with temporary_folder(spark) as folder:
        yield lambda df: materialize(df, f"{folder}/{uuid.uuid4().hex}")


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
