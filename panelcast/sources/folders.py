"""Shared file system utilities: run directories, scratch tables and small JSON documents.

Nothing here overwrites or deletes a path. Every write goes to a new path.
"""

import json
import re
import tempfile
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Above this many directories, one Spark listing job is faster than sizing each sequentially.
_FOLDER_COUNT_THRESHOLD = 32


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also holds Spark's checkpoints.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique run path under the shared directory."""
    return f"{shared_folder(spark)}/{job_name}/{uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, so tasks can open the same file."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def subfolder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map partition directory names to sizes in bytes, for a table partitioned by one column."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    if len(statuses) > _FOLDER_COUNT_THRESHOLD:
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return dict(
            files_df.groupBy(F.element_at(F.split("path", "/"), -2))
            .sum("length")
            .collect()
        )
    subdirs = (status.getPath() for status in statuses if status.isDirectory())
    return {
        subdir.getName(): fs.getContentSummary(subdir).getLength() for subdir in subdirs
    }


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table to truncate lineage. The result survives executor loss.

    The table is Parquet, so downstream steps get column pruning and Spark has accurate size
    statistics for join planning.
    """
    return save_table(rows, new_run_folder(rows.sparkSession, "scratch"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Faster than ``materialize`` for aggregates that are read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Records:
    """A directory of small, write-once JSON documents, each published atomically by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder, self._files = _resolve_hadoop_path(spark, folder)

    def __contains__(self, name: str | int) -> bool:
        return self._files.exists(self._path(self._folder, f"{name}.json"))

    def get(self, name: str | int) -> dict | None:
        """Return the named document, or ``None`` if it does not exist."""
        if name not in self:
            return None
        stream = self._files.open(self._path(self._folder, f"{name}.json"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def put(self, name: str | int, document: dict) -> None:
        """Write a document atomically by renaming a temporary file; fail if it already exists."""
        temp_path = self._path(self._folder, f".{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        path = self._path(self._folder, f"{name}.json")
        if name in self or not self._files.rename(temp_path, path):
            raise FileExistsError(path.toString())

    def last_number(self) -> int:
        """Return the highest number among documents named 1, 2, 3, ..., or 0 if there are none.

        Uses binary search, because listing the directory gets slower as documents accumulate.
        """
        upper = 1
        while upper in self:
            upper *= 2
        return (
            bisect_left(
                range(upper), True, lo=upper // 2 + 1, key=lambda n: n not in self
            )
            - 1
        )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``Path`` and its ``FileSystem``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
