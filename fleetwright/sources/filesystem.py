"""File utilities that work on any file system that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer option that enables the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# By default a file stream ignores files over a week older than the newest, so it can miss late ones.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"

_temporary_folders: set[str] = set()


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains the success marker of a completed Spark write."""
    return exists(spark, join(path, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def base_folder(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without a scheme, of a folder or of a file's parent folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    folder = (
        hadoop_path.getParent()
        if fs.getFileStatus(hadoop_path).isFile()
        else hadoop_path
    )
    return folder.toUri().getPath().rstrip("/")


def list_hidden_files(spark: SparkSession, folder: str) -> set[tuple[str, int, int]]:
    """Return the path, length and modification time of each file that Spark treats as hidden.

    The file system evaluates the glob at each depth, so other files never reach Python.
    """
    fs, _ = _get_fs_and_path(spark, folder)
    glob_prefix = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder).rstrip("/"))
    hidden_files = set()

    def glob_status(pattern: str):
        return fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []

    while glob_status(f"{glob_prefix}/*"):
        for entry in glob_status(f"{glob_prefix}/{_HIDDEN_FILE_GLOB}"):
            files = fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                hidden_files.add(
                    (
                        file.getPath().toString(),
                        file.getLen(),
                        file.getModificationTime(),
                    )
                )
        glob_prefix += "/*"
    return hidden_files


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"not a new folder: {folder}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder that :func:`make_temporary_folder` created in this run."""
    if folder not in _temporary_folders:
        raise ValueError(f"not a temporary folder of this run: {folder}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _temporary_folders.remove(folder)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a job's completion record."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
