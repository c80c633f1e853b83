"""Readers for the stored inputs of the profile jobs, each with a declared schema.

Nothing is inferred: a file whose columns do not match fails at read time
instead of silently changing types downstream. Readers take the table's path
from the caller and fail when the path matches nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("compression", T.StringType()),
    ]
)

INGEST_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("lines_read", T.LongType()),
    ]
)

STORED_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile", T.StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LOG_LINES_SCHEMA)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LOG_FILES_SCHEMA)


def read_ingest_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INGEST_LEDGER_SCHEMA)


def read_stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, STORED_PROFILES_SCHEMA)


def _fs(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    fs, target = _fs(spark, path)
    return fs.exists(target)


def complete_folders(spark: SparkSession, root: str, key: str) -> dict[int, str]:
    """Folders `<key>=<n>-<tag>` below `root` that finished writing, by n."""
    fs, top = _fs(spark, root)
    if not fs.exists(top):
        return {}
    found = {}
    for status in fs.listStatus(top):
        name, path = status.getPath().getName(), status.getPath().toString()
        if name.startswith(f"{key}=") and path_exists(spark, os.path.join(path, "_SUCCESS")):
            found[int(name.partition("=")[2].partition("-")[0])] = path
    return found


class Tables:
    """The input tables of one folder, `<root>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name + ".parquet")

    def log_lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.path("log_lines"))

    def log_files(self) -> DataFrame:
        return read_log_files(self.spark, self.path("log_files"))

    def ingest_ledger(self) -> DataFrame:
        return read_ingest_ledger(self.spark, self.path("ingest_ledger"))

    def stored_profiles(self) -> DataFrame:
        return read_stored_profiles(self.spark, self.path("stored_profiles"))
