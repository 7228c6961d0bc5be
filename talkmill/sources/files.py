"""Small-file utilities for any file system that Spark can access."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    """Mark a folder for deletion on exit. Use only for folders this application just created."""
    fs, path = _get_filesystem_and_path(spark, temp_folder)
    fs.deleteOnExit(path)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of everything in a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    fs, path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (status.getPath().toString() for status in fs.globStatus(path))
    return ["/".join(location.split("/")[-depth:]) for location in matched_paths]


def list_input_files(df: DataFrame) -> list[str]:
    """Fetch URL-encoded input paths in bulk, avoiding the per-file JVM calls of ``inputFiles``."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    lines = string_utils.join("\n", df._jdf.inputFiles())
    return lines.split("\n") if lines else []


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{location}.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def get_encoded_path(spark: SparkSession, location: str) -> str:
    """Return a location's absolute, URL-encoded path as it appears in Spark's file metadata."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().getRawPath()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
