"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def partition_path(parent: str, kind: str, name: str) -> str:
    """Return ``parent/kind=name``, rejecting names that could resolve to another path."""
    if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
        raise ValueError(
            f"{kind} name {name!r} may only hold letters, digits, '_', '.' and '-'"
        )
    return f"{parent}/{kind}={name}"


def to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``, so a file stream accepts a non-directory path."""
    parent, name = path.rsplit("/", 1)
    return f"{_escape_glob(parent)}/{{{_escape_glob(name)}}}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List entry names in ``folder`` matching ``pattern``; empty if ``folder`` does not exist."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob(spark, folder, pattern)) > 0


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the subdirectories of ``folder`` that have a success marker."""
    markers = _glob(spark, folder, f"*/{SUCCESS_MARKER}")
    return [marker.getPath().getParent().getName() for marker in markers]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count (excluding the success marker) and total bytes under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount() - is_write_complete(spark, path), summary.getLength()


def publish(spark: SparkSession, staged: str, pattern: str, destination: str) -> None:
    """Move the files of a completed write into a table, preserving paths relative to ``staged``.

    Each file is only ever in one of the two locations, so an interrupted call is safe to retry.
    """
    fs, target_dir = _resolve_hadoop_path(spark, destination)
    depth = pattern.count("/") + 1
    for status in _glob(spark, staged, pattern):
        path = status.getPath()
        target_path = target_dir.suffix(
            "/" + "/".join(path.toString().split("/")[-depth:])
        )
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {path.toString()} into {destination}")


class ProgressMarker:
    """A tuple of integers that a single job updates frequently. It is encoded in a directory name,
    so saving is a single rename, and neither saving nor reading needs a Spark job.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def read(self) -> tuple[int, ...] | None:
        markers = (
            tuple(map(int, name.split("_")))
            for name in names(self._spark, self._folder)
        )
        return max(markers, default=None)

    def save(self, *values: int) -> None:
        old_values = self.read()
        fs, new_path = _resolve_hadoop_path(self._spark, self._path(values))
        if old_values is None:
            fs.mkdirs(new_path)
        elif old_values != values and not fs.rename(
            _path(self._spark, self._path(old_values)), new_path
        ):
            raise OSError(f"could not update {self._folder}")

    def _path(self, values: tuple[int, ...]) -> str:
        return f"{self._folder}/{'_'.join(map(str, values))}"


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
