"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_glob_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over glob matches in reverse name order, fetching each path lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(iter_glob_reversed(spark, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
