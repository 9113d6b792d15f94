"""Tables as plain Parquet that a rerun can replace while others read them.

Every write goes to a new folder below the table's own. Spark marks a folder as
complete when its job has ended, and the newest complete folder is the table, so a
stopped write is never seen and can simply be repeated. A short note in the folder's name
tells what the table was made from. Older folders are left for the warehouse's owner to expire.
Jobs that write to the same table at the same time belong in a table format of the cluster.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Version:
    """A complete folder of a table, and the note it was written with."""

    path: str
    note: str


def _files(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def source_note(spark: SparkSession, path: str) -> str:
    """A digest of a Parquet source's place and of its files' names, sizes and times: another export has another one."""
    files = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for pattern in (path, f"{path}/*") for f in _files(spark, pattern))
    return hashlib.sha256(repr((path, files)).encode()).hexdigest()[:16]


def file_bytes(df: DataFrame) -> int:
    """The size of the files that a table is read from; 0 if there are none."""
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    return sum(f.getLen() for folder in folders for f in _files(df.sparkSession, f"{folder}/*.parquet"))


def new_folder(path: str, note: str = "") -> str:
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{note}"


def write_table(df: DataFrame, path: str, note: str = "") -> int:
    """Write ``df`` as the new content of the table at ``path``; returns the number of rows, counted on the way."""
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(new_folder(path, note))
    return int(rows.get["n"])


def current(spark: SparkSession, path: str) -> Version | None:
    """The newest complete folder of a table, or None if there is none."""
    done = [f.getPath().getParent() for f in _files(spark, f"{path.rstrip('/')}/v*/_SUCCESS")]
    newest = max(done, key=lambda p: p.getName(), default=None)
    return newest and Version(newest.toString(), newest.getName().split("-", 1)[1])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``; fails when no write has been completed."""
    version = current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(version.path)
