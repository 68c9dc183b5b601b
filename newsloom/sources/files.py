"""Helpers for paths and small text files on the session's Hadoop file system."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

from newsloom.errors import InvalidInputError, MissingInputError

Paths = str | Sequence[str]

MAX_TEXT_BYTES = 256 * 1024 * 1024


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(hadoop_path) or ()


def count_names(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the entries in a folder that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in a folder that match a glob pattern, in ascending order."""
    return [match.getPath().getName() for match in _glob_status(spark, folder, pattern)]


def find_first_existing_path(spark: SparkSession, candidates: Paths) -> str:
    """Return the first candidate path that exists, or raise `MissingInputError`."""
    paths = [candidates] if isinstance(candidates, str) else list(candidates)
    for path in paths:
        if exists(spark, path):
            return path
    raise MissingInputError(f"No input found; looked for {', '.join(paths)}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a saved state or model."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, find_first_existing_path(spark, path)
    )
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_TEXT_BYTES:
        raise InvalidInputError(f"{path} is larger than {MAX_TEXT_BYTES:,} bytes")
    with closing(file_system.open(hadoop_path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file to a temporary path and rename it, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Use the raw local file system: Hadoop's checksum file would make the file unreadable once edited.
        file_system = hadoop.FileSystem.getLocal(file_system.getConf()).getRaw()
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path):
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, hadoop_path, rename_options)
    elif not file_system.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run in the meantime")
