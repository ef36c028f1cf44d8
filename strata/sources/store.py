"""A versioned table store on any Hadoop-compatible file system.

Overwriting a Parquet path from a plan that reads the same path fails and can
leave the path without data, and plain Parquet has no ``MERGE``. So a stored
table is a folder of numbered versions and a log of commits::

    <root>/v=000001/...            what one writer wrote
    <root>/v=000002/...
    <root>/commits/000001.json     the version that counts from this commit on

A version counts only once its commit exists. A commit is created in one step
that fails if another writer took its number, so a failed or interrupted write
never damages the table, and of two writers one always learns that the table
has changed. Nothing is overwritten; old versions stay for audit and recovery.
A version may carry side tables (for instance an audit) in sub-folders.

A table may also be written in segments. The commit then lists the folders of
each segment, and a new version carries the folders that it doesn't change
forward from earlier ones instead of writing their rows again.

The store root comes from the session. ``spark.strata.tables.dir`` names the
folder that holds the tables across sessions; where it is unset, tables live
under ``<spark.checkpoint.dir>/strata``, the shared folder of the cluster.
Several writers need a file system whose rename never replaces a file, such as
HDFS; local folders are handled too.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_DIR = re.compile(r"^v=(\d+)$")
MAIN = "table"
COMMITS = "commits"
HISTORY = "history"
SEGMENT = "_segment"

# Folders of a segment from which on the next write joins them.
MANY_FOLDERS = 12

Folders = dict[str, list[str]]  # of each segment


class Conflict(Exception):
    """Another writer changed the table since it was read."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    jpath, fs = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            conf = jdir.get()
    if not conf:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return conf.rstrip("/") + "/strata"


def table_root(spark: SparkSession, name: str) -> str:
    """The folder of the stored table ``name``."""
    root = spark.conf.get("spark.strata.tables.dir", None)
    return f"{root.rstrip('/') if root else shared_root(spark)}/{name}"


@dataclass(frozen=True)
class Version:
    """One written version. ``commit`` is its place in the log, ``segments``
    holds the folders and schema of each segmented table, and ``notes`` what
    the writer wants to find again."""

    number: int
    path: str
    commit: int = 0
    segments: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def part(self, name: str) -> str:
        return f"{self.path}/{name}"

    def folders(self, name: str) -> Folders:
        return self.segments[name]["folders"] if name in self.segments else {}


def _put_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content, or return False if it exists."""
    target, fs = _jvm_fs(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    if fs.getUri().getScheme() != "file":
        if fs.rename(draft, target):
            return True
        fs.delete(draft, False)
        return False
    # A local rename replaces files, a new link doesn't.
    link, source = (jvm.java.nio.file.Paths.get(p.toUri().getPath(), spark.sparkContext._gateway.new_array(jvm.String, 0)) for p in (target, draft))
    try:
        jvm.java.nio.file.Files.createLink(link, source)
    except Py4JJavaError as e:
        if "FileAlreadyExists" not in e.java_exception.getClass().getName():
            raise
        return False
    finally:
        fs.delete(draft, False)
    return True


def versions(spark: SparkSession, root: str) -> list[int]:
    """All version numbers under ``root``, committed or not."""
    return sorted(int(m.group(1)) for m in map(VERSION_DIR.match, list_dirs(spark, root)) if m)


def latest(spark: SparkSession, root: str) -> Version | None:
    """The version of the last commit, or None for a table never written."""
    jpath, fs = _jvm_fs(spark, f"{root}/{COMMITS}")
    if not fs.exists(jpath):
        return None
    files = {f.getPath().getName(): f.getPath() for f in fs.listStatus(jpath)}
    commits = sorted(n for n in files if re.fullmatch(r"\d+\.json", n))
    if not commits:
        return None
    stream = fs.open(files[commits[-1]])
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    told = json.loads(text)
    path = f"{root}/v={told['number']:06d}"
    return Version(told["number"], path, int(commits[-1][:-5]), told["segments"], told["notes"])


def next_version(spark: SparkSession, root: str) -> Version:
    """Claim a fresh version folder, numbered above every earlier attempt."""
    taken = versions(spark, root)
    n = taken[-1] + 1 if taken else 1
    while not _put_new(spark, f"{root}/v={n:06d}/_claimed", ""):
        n += 1
    return Version(n, f"{root}/v={n:06d}")


def commit(spark: SparkSession, root: str, version: Version, base: Version | None, replace: bool = False) -> Version:
    """Let ``version`` count as the successor of ``base``.

    Raises :class:`Conflict` if ``base`` already has one. With ``replace`` the
    version doesn't build on earlier ones and follows whatever is there.
    """
    text = json.dumps({"number": version.number, "segments": version.segments, "notes": version.notes})
    while True:
        place = (base.commit if base else 0) + 1
        if _put_new(spark, f"{root}/{COMMITS}/{place:06d}.json", text):
            return Version(version.number, version.path, place, version.segments, version.notes)
        if not replace:
            raise Conflict(f"{root} has changed since commit {place - 1}")
        base = latest(spark, root)


def write_version(
    spark: SparkSession,
    root: str,
    table: DataFrame,
    sides: dict[str, DataFrame] | None = None,
    partition_by: list[str] | None = None,
    parallel: int = 1,
) -> Version:
    """Write ``table`` (and its side tables) as a new complete version.

    With ``parallel`` above 1, up to that many side tables are written at
    once from driver threads, each as its own Spark job, so small tables do
    not wait on each other. The version is committed after all have succeeded.
    """
    version = next_version(spark, root)

    def write_side(item: tuple[str, DataFrame]) -> None:
        name, side = item
        side.write.mode("errorifexists").parquet(version.part(name))

    items = list((sides or {}).items())
    if parallel > 1 and len(items) > 1:
        with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
            for done in [pool.submit(write_side, item) for item in items]:
                done.result()
    else:
        for item in items:
            write_side(item)
    writer = table.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version.part(MAIN))
    return commit(spark, root, version, latest(spark, root), replace=True)


def read_version(spark: SparkSession, version: Version, part: str = MAIN, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version.part(part))


def read_latest(spark: SparkSession, root: str, part: str = MAIN, schema=None) -> DataFrame | None:
    version = latest(spark, root)
    if version is None:
        return None
    return read_version(spark, version, part, schema)


def write_segments(version: Version, name: str, rows: DataFrame, segment: Column, carried: Folders | None = None) -> Version:
    """Write the rows of a segmented table that ``version`` adds.

    ``segment`` names each row's segment. ``carried`` holds the folders of
    earlier versions that stay as they are; new rows of a carried segment get a
    folder of their own. A segment with many folders is joined into one.
    """
    spark = rows.sparkSession
    kept = dict(carried or {})
    many = [s for s, folders in kept.items() if len(folders) >= MANY_FOLDERS]
    if many:
        small = [f for s in many for f in kept.pop(s)]
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*small))
    # Rows of a segment are brought together in few files; Spark splits large ones.
    placed = rows.withColumn(SEGMENT, segment).hint("rebalance", SEGMENT)
    placed.write.mode("errorifexists").partitionBy(SEGMENT).parquet(version.part(name))
    for folder in list_dirs(spark, version.part(name)):
        own = folder.removeprefix(f"{SEGMENT}=")
        kept[own] = [*kept.get(own, []), f"{version.part(name)}/{folder}"]
    told = {"folders": kept, "schema": rows.schema.jsonValue()}
    return Version(version.number, version.path, version.commit, {**version.segments, name: told}, version.notes)


def add_to_segment(version: Version, name: str, rows: DataFrame, segment: str, carried: Folders | None = None) -> Version:
    """Write all of ``rows`` to one segment and carry the others forward.

    Each task writes the rows that it has, so nothing is shuffled or sorted. If the
    segment has many folders, they are joined.
    """
    kept = dict(carried or {})
    own = kept.pop(segment, [])
    if len(own) >= MANY_FOLDERS:
        rows = rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*own))
        own = []
    folder = f"{version.part(name)}/{SEGMENT}={segment}"
    rows.write.mode("errorifexists").parquet(folder)
    told = {"folders": {**kept, segment: [*own, folder]}, "schema": rows.schema.jsonValue()}
    return Version(version.number, version.path, version.commit, {**version.segments, name: told}, version.notes)


def segment_schema(version: Version, name: str) -> T.StructType:
    return T.StructType.fromJson(version.segments[name]["schema"])


def read_segments(spark: SparkSession, version: Version, name: str, wanted: Callable[[str], bool] | None = None) -> DataFrame:
    """A segmented table, or those of its segments that are ``wanted``. A column
    that older folders lack is NULL there."""
    schema = segment_schema(version, name)
    folders = [f for s, fs in version.folders(name).items() if wanted is None or wanted(s) for f in fs]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_history_table(spark: SparkSession, version: Version) -> DataFrame:
    """The whole stored history of a version."""
    return read_segments(spark, version, HISTORY)
