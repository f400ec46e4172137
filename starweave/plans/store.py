"""Versioned storage of the warehouse tables as Parquet.

A warehouse folder holds

* ``versions/<version>/<table>/``: the Parquet data of each stored table;
* ``_published/<number>.json``: one small file per publication, which lists the
  folders that make up every table from then on.

A build writes every table of a new version first and publishes them last, in one
file.  Readers take the newest publication and read exactly its folders, so they see
either the previous complete version or the new one, never a mix; a build that stops
midway leaves only unpublished folders behind.  A table may span several folders: an
incremental refresh adds a folder of new fact rows instead of rewriting the fact.

Several jobs can publish into one store at the same time.  A publication names only
the tables that it changes and takes the others as they are by then; the next number
goes to one job alone.  If another job changed one of the same tables meanwhile, the
publication is refused with ``Conflict``, and ``until_published`` runs the work again
on top of the other job's result.

Keyed tables kept current by ``upsert`` are merged on read: each change set is written
as a new folder holding only the changed keys' rows, and a reader keeps, for every key,
the rows of the newest folder that has it.  A change set therefore costs its own size,
not the table's; every ``compact_after`` change sets the folders are merged into one so
that reads stay cheap.  The publication records the key of such a table, so every reader
merges it.

Columns whose names begin with an underscore only lay out the files; readers do
not see them.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPACT_AFTER = 16
SEQUENCE_COLUMN = "_sequence"
MOST_TRIES = 20

Result = TypeVar("Result")

# A local file system looks for a file and then renames onto it; one job at a time does both.
_renaming = threading.Lock()


class NothingPublished(RuntimeError):
    """The warehouse folder has no published version."""


class Conflict(RuntimeError):
    """Another job published one of the same tables first."""


@dataclass(frozen=True)
class Version:
    """What one publication makes current."""

    name: str
    number: int
    paths: dict[str, tuple[str, ...]]
    path_rows: dict[str, int]
    keys: dict[str, str]  # of the tables kept by ``upsert``
    schemas: dict[str, str] = field(default_factory=dict)  # of the folders, as JSON
    batches: dict[str, int] = field(default_factory=dict)  # last batch of each stream

    @property
    def rows(self) -> dict[str, int]:
        return {t: sum(self.path_rows[p] for p in ps) for t, ps in self.paths.items()}


NO_VERSION = Version("", 0, {}, {}, {})


def until_published(work: Callable[[], Result]) -> Result:
    """Run ``work``, again each time that another job publishes one of its tables first."""
    for _ in range(MOST_TRIES - 1):
        try:
            return work()
        except Conflict:
            continue
    return work()


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, str] = {}  # of the folders this store has written or found published

    def new_version(self) -> str:
        return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def write(self, df: DataFrame, version: str, table: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as ``table`` of ``version`` (replacing a half-written
        copy from an interrupted attempt) and return its folder."""
        path = self.table_path(version, table)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.schemas[path] = df.schema.json()
        return path

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """One table stored in several folders.  Each folder is read on its
        own (a folder may be partitioned) and the parts are unioned.  The schema
        it was written with also reads a folder without any row."""
        table = None
        for path in paths:
            reader = self.spark.read
            if path in self.schemas:
                reader = reader.schema(StructType.fromJson(json.loads(self.schemas[path])))
            part = reader.parquet(path)
            table = part if table is None else table.unionByName(part)
        return table

    def count_paths(self, paths: dict[str, Sequence[str]], known: dict[str, int] | None = None) -> dict[str, int]:
        """Row count of every folder, reusing ``known`` counts of unchanged folders."""
        known = known or {}
        return {
            p: known[p] if p in known else self.read_paths([p]).count()
            for ps in paths.values()
            for p in ps
        }

    def publish(
        self,
        version: str,
        tables: dict[str, Sequence[str]],
        since: Version,
        keys: dict[str, str] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> Version:
        """Make these folders the current ones of their tables, all at once.

        Every other table stays as it is by then.  ``since`` is the version that the
        work started from: if one of ``tables`` has changed after it, nothing is
        published and ``Conflict`` is raised.  ``keys`` gives the key of each table
        whose folders hold changes to the folders before them, ``batch`` the stream
        and the number of its batch that this publication applies."""
        rows = self.count_paths(tables, since.path_rows)
        while True:
            now = self.current_or_empty()
            changed = [t for t in tables if now.paths.get(t) != since.paths.get(t)]
            if changed:
                raise Conflict(f"{', '.join(changed)} of {self.root} changed since version {since.name or 'none'}")
            paths = {**now.paths, **{t: tuple(ps) for t, ps in tables.items()}}
            used = {p for ps in paths.values() for p in ps}
            published = Version(
                version,
                now.number + 1,
                paths,
                {p: n for p, n in {**now.path_rows, **rows}.items() if p in used},
                {**{t: k for t, k in now.keys.items() if t not in tables}, **(keys or {})},
                {p: s for p, s in {**now.schemas, **self.schemas}.items() if p in used},
                {**now.batches, **dict([batch] if batch else [])},
            )
            if self._add_publication(published):
                return published

    def _add_publication(self, version: Version) -> bool:
        """Store ``version`` under its number, whole or not at all; False if the number is taken."""
        context = self.spark.sparkContext
        hadoop, settings = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
        target = hadoop.Path(f"{self.root}/_published/{version.number:012d}.json")
        draft = hadoop.Path(f"{self.root}/_published/.{uuid.uuid4().hex}")
        out = target.getFileSystem(settings).create(draft, False)
        out.write(json.dumps(vars(version)).encode())
        out.close()
        plain = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)  # does not overwrite
        qualified = target.getFileSystem(settings).makeQualified(target)
        try:
            with _renaming:
                hadoop.FileContext.getFileContext(qualified.toUri(), settings).rename(draft, target, plain)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            target.getFileSystem(settings).delete(draft, False)
            return False
        return True

    def current(self) -> Version:
        """The most recently published version."""
        return self.published("*")

    def published(self, number: int | str) -> Version:
        """The version of one publication, also if later ones have replaced it."""
        context = self.spark.sparkContext
        name = f"{number:012d}" if isinstance(number, int) else number
        pattern = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published/{name}.json")
        found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern)
        if not found:
            raise NothingPublished(self.root)
        newest = max(f.getPath().toString() for f in found)
        version = Version(**json.loads(self.spark.read.text(newest, wholetext=True).first()[0]))
        self.schemas.update(version.schemas)
        return Version(**{**vars(version), "paths": {t: tuple(ps) for t, ps in version.paths.items()}})

    def current_or_empty(self) -> Version:
        try:
            return self.current()
        except NothingPublished:
            return NO_VERSION

    def has_applied(self, stream: str, batch: int) -> bool:
        """Whether a publication has applied this batch of ``stream``, or a later one."""
        return self.current_or_empty().batches.get(stream, -1) >= batch

    def read_version(self, version: Version) -> dict[str, DataFrame]:
        """The tables of ``version``, each with the rows that hold in it."""
        tables = {}
        for table, paths in version.paths.items():
            key = version.keys.get(table)
            df = self.merge_folders(paths, key) if key else self.read_paths(paths)
            tables[table] = df.select(*[c for c in df.columns if not c.startswith("_")])
        return tables

    def read_current(self) -> dict[str, DataFrame]:
        """The tables of the current version."""
        return self.read_version(self.current())

    def replace_table(self, table: str, df: DataFrame, version: str | None = None) -> str:
        """Store ``df`` as ``table`` and publish it; returns the version.  Whatever
        another job makes of the table meanwhile is replaced too."""
        version = version or self.new_version()
        folder = self.write(df, version, table)
        until_published(lambda: self.publish(version, {table: [folder]}, self.current_or_empty()))
        return version

    def register_views(self, prefix: str = "") -> list[str]:
        """Temporary views, one per table of the current version, so that the
        stored tables can be queried by name with ``spark.sql``."""
        names = []
        for table, df in self.read_current().items():
            df.createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def upsert(
        self,
        version: str,
        table: str,
        changes: DataFrame,
        key: str,
        compact_after: int = COMPACT_AFTER,
        batch: tuple[str, int] | None = None,
    ) -> None:
        """Publish ``version`` in which the rows of the keys present in
        ``changes`` are replaced by the rows of ``changes``.

        Only ``changes`` is written.  When the table then spans more than
        ``compact_after`` folders, they are merged (by ``key``) into one."""
        delta = self.write(changes, version, table)

        def add() -> None:
            current = self.current_or_empty()
            folders = [*current.paths.get(table, ()), delta]
            if len(folders) > compact_after:
                folders = [self.write(self.merge_folders(folders, key), version, f"{table}.compacted")]
            self.publish(version, {table: folders}, current, {table: key}, batch)

        until_published(add)

    def merge_folders(self, folders: Sequence[str], key: str) -> DataFrame:
        """Rows of ``folders`` (oldest first) with, per key, only the rows of
        the newest folder holding that key.

        All folders are shuffled and sorted once, together: a join with the newest
        sequence numbers would be run for each folder, all in the same task."""
        tagged = None
        for i, folder in enumerate(folders):
            part = self.read_paths([folder]).withColumn(SEQUENCE_COLUMN, F.lit(i))
            tagged = part if tagged is None else tagged.unionByName(part)
        newest = F.max(SEQUENCE_COLUMN).over(Window.partitionBy(key))
        kept = tagged.where(F.col(key).isNotNull()).withColumn("_newest", newest).where(F.col(SEQUENCE_COLUMN) == F.col("_newest"))
        return kept.drop(SEQUENCE_COLUMN, "_newest")
