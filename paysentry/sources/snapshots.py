"""Writing tables: snapshots published all-or-nothing, appends, replacements.

Parquet has no multi-table transaction, so a refresh writes every table
under a new snapshot folder and only then adds an empty commit file that
names it. The commit with the highest number is current. Publishing only
ever creates a file: no moment exists in which an earlier snapshot is hidden,
and readers see the old snapshot or the new one, never a mix.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from paysentry.session import new_run_dir

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` named by the ``column=value`` folders directly under ``path``."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _last_commit(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and snapshot name of the newest commit under ``root``."""
    fs, p, _ = _fs(spark, f"{root}/{COMMITS}")
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    commits = [n.split("-", 1) for n in names if n[:1].isdigit()]
    return max(((int(number), name) for number, name in commits), default=None)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The published snapshot folder under ``root``, or None before the first publish."""
    last = _last_commit(spark, root)
    return f"{root}/{last[1]}" if last else None


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write all tables under a new snapshot folder, then commit that folder.

    A failure at any point leaves the visible snapshot unchanged; a
    half-written folder is never referenced.
    """
    name = f"snapshot={uuid.uuid4().hex}"
    folder = f"{root}/{name}"
    for t, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{t}.parquet")
    commit_snapshot(spark, root, name)
    return folder


def commit_snapshot(spark: SparkSession, root: str, name: str) -> None:
    """Make the finished folder ``name`` under ``root`` the current snapshot."""
    last = _last_commit(spark, root)
    fs, commit, _ = _fs(spark, f"{root}/{COMMITS}/{last[0] + 1 if last else 1:012d}-{name}")
    fs.create(commit, False).close()


def commits(spark: SparkSession, root: str) -> int:
    """How many snapshots were published under ``root``."""
    last = _last_commit(spark, root)
    return last[0] if last else 0


def content_mark(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when files of the given tables are added, replaced or removed."""
    marks = []
    for path in paths:
        fs, p, _ = _fs(spark, path)
        size = fs.getContentSummary(p)
        marks.append((path, size.getLength(), size.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return hashlib.sha1(repr(marks).encode()).hexdigest()[:16]


def read_snapshot_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no snapshot published under {root}")
    return spark.read.parquet(f"{snap}/{table}.parquet")


def written_once(df: DataFrame, kind: str) -> DataFrame:
    """The same rows from a new Parquet table of this run, for frames that are read several times."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; existing files are never rewritten."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table. ``df`` must not read ``path`` itself."""
    df.write.mode("overwrite").parquet(path)
