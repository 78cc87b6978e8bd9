"""File system utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_overwrite(
    spark: SparkSession,
    folder: str,
    own_names: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than Spark output files or ``own_names``."""
    for name in list_child_names(spark, folder):
        if partition_by and name.startswith(f"{partition_by[0]}="):
            require_safe_overwrite(
                spark, f"{folder}/{name}", partition_by=partition_by[1:]
            )
        elif name not in own_names and not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} is not replaced, as it holds {name}, which no earlier run wrote."
            )


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_session_folder(spark: SparkSession, path: str, private: bool = False) -> str:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path exists.

    A ``private`` folder is accessible only to its owner.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    if private:
        fs.setPermission(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
        )
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder under ``parent`` and delete it when the context exits."""
    path = make_session_folder(spark, f"{parent}/riskloom-passing-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def listing_digest(spark: SparkSession, folders: Sequence[str]) -> str:
    """Return a hash that changes whenever a file under ``folders`` is added, removed, resized or rewritten."""
    listing_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    return listing_df.selectExpr(
        "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    """Ensure an empty folder exists for files written directly by tasks, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if ``path`` is on HDFS or an object store."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
