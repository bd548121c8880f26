"""Tables that grow by named commits, so that a write can be repeated and a reader never sees half of one.

A commit's rows go to a folder of their own. Then one small record, put in place by a rename, makes them part
of the table. Repeating a commit by its name changes nothing; what an interrupted one left behind is never read,
because the next attempt takes another folder. A commit may replace the partitions that it holds rows for, or
the whole table. One writer at a time.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORD = re.compile(r"(\d{12})\.([0-9a-f]{32})\.(.+)\.json")
WHOLE_TABLE = "*"


@dataclass
class Commit:
    """``replaces`` are partitions such as ``day=2025-03-03``, or ``WHOLE_TABLE``."""

    number: int
    folder: str
    name: str
    replaces: list[str]


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, size) of what lies in a folder; nothing if it doesn't exist."""
    place, store = _open(spark, path)
    return [(s.getPath().getName(), s.getLen()) for s in store.listStatus(place)] if store.exists(place) else []


def commits(spark: SparkSession, path: str) -> list[Commit]:
    """The table's commits in order. Only records that replace something are opened."""
    found = []
    for name, size in sorted(_names(spark, os.path.join(path, "_commits"))):
        record = RECORD.fullmatch(name)
        if record:
            replaces = []
            if size:
                place, store = _open(spark, os.path.join(path, "_commits", name))
                stream = store.open(place)
                try:
                    replaces = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
            found.append(Commit(int(record[1]), record[2], record[3], replaces))
    return found


def append(
    rows: DataFrame,
    path: str,
    name: str,
    partition_by: Iterable[str] = (),
    replace: bool = False,
    unless_known: Iterable[str] = (),
    file_format: str = "parquet",
) -> bool:
    """Add ``rows`` as commit ``name``; False if the table has that commit already.

    With ``replace`` the rows take the place of those in the same partitions of the first ``partition_by`` column, or of
    all rows in a table without partitions. Rows whose ``unless_known`` columns equal those of a row in the table are left out.
    """
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(f"not a commit name: {name!r}")
    spark, done = rows.sparkSession, commits(rows.sparkSession, path)
    if any(commit.name == name for commit in done):
        return False
    keys, partition_by, schema = list(unless_known), list(partition_by), rows.schema
    if keys and done:
        known = read(spark, path, schema, file_format=file_format).select(*(f"`{k}`" for k in keys)).distinct()
        same = [rows[k].eqNullSafe(known[k]) for k in keys]
        rows = rows.join(known, same, "left_anti")
    folder = uuid.uuid4().hex
    writer = (rows.repartition(*partition_by) if partition_by else rows).write.format(file_format)
    writer = writer.option("ignoreNullFields", "false") if file_format == "json" else writer
    target = os.path.join(path, f"commit={folder}")
    (writer.partitionBy(*partition_by) if partition_by else writer).save(target)
    replaces = []
    if replace:
        replaces = [n for n, _ in _names(spark, target) if n.startswith(f"{partition_by[0]}=")] if partition_by else [WHOLE_TABLE]
    _record(spark, path, Commit(done[-1].number + 1 if done else 0, folder, name, replaces))
    return True


def _record(spark: SparkSession, path: str, commit: Commit) -> None:
    draft, store = _open(spark, os.path.join(path, "_commits", f".{commit.folder}"))
    out = store.create(draft, False)
    try:
        if commit.replaces:
            out.write(bytearray(json.dumps(commit.replaces).encode()))
    finally:
        out.close()
    final, _ = _open(spark, os.path.join(path, "_commits", f"{commit.number:012d}.{commit.folder}.{commit.name}.json"))
    if not store.rename(draft, final):
        raise OSError(f"could not put {final} in place")


def read(
    spark: SparkSession, path: str, schema: StructType | str, names: Iterable[str] | None = None, file_format: str = "parquet"
) -> DataFrame:
    """The table's rows, or those that the named commits brought and later ones did not replace."""
    wanted = None if names is None else set(names)
    replaced: set[str] = set()
    folders = []
    for commit in reversed(commits(spark, path)):
        if WHOLE_TABLE in replaced:
            break
        folder = os.path.join(path, f"commit={commit.folder}")
        if wanted is None or commit.name in wanted:
            parts = [n for n, _ in _names(spark, folder)] if replaced else []
            if replaced.intersection(parts):
                folders += [os.path.join(folder, n) for n in parts if "=" in n and n not in replaced]
            else:
                folders.append(folder)
        replaced.update(commit.replaces)
    if not folders:
        return spark.createDataFrame([], schema)
    found = spark.read.format(file_format).schema(schema).option("basePath", path).load(folders)
    wanted_columns = spark.createDataFrame([], schema).columns if isinstance(schema, str) else schema.names
    return found.select(*(f"`{c}`" for c in wanted_columns))
