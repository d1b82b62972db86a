"""Versioned storage of the three stored tables, and table lifecycle.

Parquet has no multi-table transaction. A state folder therefore holds
numbered versions, each a complete set of tables written by one sync, and a
commit log. Readers take the highest committed version, so they see the old
or the new state, never a mix; a version is written in full before its
commit record is appended, and a version that is already committed is never
written again.

Layout under a state root::

    v=<n>-<attempt>/calendar_event/start_month=<m>/   (months written by version n)
    v=<n>-<attempt>/calendar_category/
    v=<n>-<attempt>/calendar_event_calendar_category/
    v=<n>-<attempt>/<extra tables, e.g. quarantine>/
    v=<n>-<attempt>/<records>/              (rows this version adds to a running record)
    v=<n>-<attempt>/_manifest/              (table, part, folder of every part)
    _commits/                               (version, its folder, and who wrote it)

Every attempt to write a version has a folder of its own, so two writers never
overwrite each other's files; the commit record names the folder that counts.

A version's event table is the union of the month folders its manifest
names, which may belong to earlier versions. So may those of *records*, further
tables that a state keeps: of some, such as the landed pages taken so far, each version
adds rows; others are laid out by month, and a version replaces the months it changes.
*Derived tables* are records that every version brings up to date from the events it
changes, whoever writes it (see ``timeledger.plans.derived``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql import types as T

from timeledger import schemas as S
from timeledger.functions import times as TM
from timeledger.operators.distribute import key_filter, split_listed
from timeledger.sources.tables import CalendarTables

COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False), T.StructField("folder", T.StringType(), True),
                              T.StructField("writer", T.StringType(), True)])
LAYOUT_COLUMN = "start_month"


def write_event_table(events: DataFrame, path: str, by_month: bool = False) -> None:
    """Write the event table laid out by the month of its start.

    A date lookup then reads only its months (the caller adds the month
    predicate; Catalyst does not derive it from a start_date range). The
    rows are rebalanced by month first: small months share a writer, a
    large one is spread over several, and the number of files follows the
    data, not the number of shuffle partitions. With ``by_month`` each task
    splits its own rows by month, without a shuffle: for rows read from such a
    layout or from large files, or that come in few, large partitions.
    """
    rows = events.select(*S.EVENT_COLUMNS, TM.month_key("start_date").alias(LAYOUT_COLUMN))
    ((rows if by_month else rows.hint("rebalance", LAYOUT_COLUMN)).write.mode("overwrite").partitionBy(LAYOUT_COLUMN).parquet(path))


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(S.CALENDAR_EVENT.fields + [T.StructField(LAYOUT_COLUMN, T.StringType(), True)])
    return spark.read.schema(schema).parquet(path).select(*S.EVENT_COLUMNS)


def write_tables(tables: CalendarTables, folder: str) -> None:
    write_event_table(tables.events, f"{folder}/{S.EVENT_TABLE}")
    tables.categories.select(*S.CATEGORY_COLUMNS).write.mode("overwrite").parquet(f"{folder}/{S.CATEGORY_TABLE}")
    tables.links.select(*S.LINK_COLUMNS).write.mode("overwrite").parquet(f"{folder}/{S.LINK_TABLE}")


def read_tables(spark: SparkSession, folder: str) -> CalendarTables:
    return CalendarTables(
        read_event_table(spark, f"{folder}/{S.EVENT_TABLE}"),
        spark.read.schema(S.CALENDAR_CATEGORY).parquet(f"{folder}/{S.CATEGORY_TABLE}"),
        spark.read.schema(S.EVENT_CATEGORY_LINK).parquet(f"{folder}/{S.LINK_TABLE}"),
    )


MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([T.StructField(n, T.StringType(), False) for n in ("table_name", "part", "path")])
WHOLE_TABLE = ""
TASK_NARROW_ROWS = 1_000_000  # links or other narrow rows that one task writes by month
RECORD_PARTS = 100  # a record in more parts is written together as one
DERIVED = "derived_"  # begins the name of every derived table
# Folder name Spark gives rows whose layout value is null.
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


def month_part(ts: str = "start_date"):
    """Layout key of an event row, as it appears in its folder name."""
    return F.coalesce(TM.month_key(ts), F.lit(NULL_MONTH))


class MonthRows(NamedTuple):
    """New rows of a record laid out by month, in column ``start_month``, and the months they replace.
    With about ``count`` of them known, few tasks split them by month; otherwise they are shuffled by it."""

    rows: DataFrame
    months: set[str]
    count: int | None = None


class Change(NamedTuple):
    """What a version does to the stored tables: the rows of the months it writes, before and after.
    Where only a few events differ, the rows of these.

    ``as_of`` is null for the tables that a state starts from.
    """

    version: int
    as_of: dt.datetime | None
    before: CalendarTables
    after: CalendarTables


class DerivedTable(Protocol):
    """A record that follows the stored tables."""

    name: str

    def update(self, store: StateStore, base_version: int | None, change: Change) -> DataFrame | MonthRows:
        """The rows that a change adds, or those of the months it alters."""


def row_month():
    """The month part that a row of a record laid out by month was read from."""
    return F.regexp_extract(F.input_file_name(), f"/{LAYOUT_COLUMN}=([^/]+)/", 1)


def _write_link_months(spark: SparkSession, links: DataFrame, event_path: str, path: str, by_month: bool = False) -> None:
    """Write links laid out by the start month of their event.

    The months come from the event folder just written (event_id and the
    folder names only). Links of events not in it go to the null-month part.
    With ``by_month``, few tasks split the joined links by month, without a further shuffle.
    """
    schema = T.StructType(S.CALENDAR_EVENT.fields + [T.StructField(LAYOUT_COLUMN, T.StringType(), True)])
    months = spark.read.schema(schema).parquet(event_path).select(
        "event_id", F.coalesce(LAYOUT_COLUMN, F.lit(NULL_MONTH)).alias(LAYOUT_COLUMN))
    placed = (links.select(*S.LINK_COLUMNS).join(months, "event_id", "left")
              .select(*S.LINK_COLUMNS, F.coalesce(LAYOUT_COLUMN, F.lit(NULL_MONTH)).alias(LAYOUT_COLUMN)))
    placed = placed.coalesce(months.count() // TASK_NARROW_ROWS + 1) if by_month else placed.hint("rebalance", LAYOUT_COLUMN)
    placed.write.mode("overwrite").partitionBy(LAYOUT_COLUMN).parquet(path)


def _written_month_parts(spark: SparkSession, path: str, schema: T.StructType = S.CALENDAR_EVENT) -> dict[str, str]:
    """Month -> folder of every month part just written under ``path``.

    Taken from the file listing; no data is read.
    """
    listed = spark.read.schema(schema).parquet(path).inputFiles()
    parts = {}
    for f in listed:
        folder = f[: f.rindex("/")]
        leaf = folder[folder.rindex("/") + 1:]
        if leaf.startswith(f"{LAYOUT_COLUMN}="):
            parts[unquote(leaf.split("=", 1)[1])] = folder
    return parts


class StateStore:
    """Numbered, committed versions of the stored tables under one root.

    Each version has a manifest: one row per part of a table, with the
    folder holding it. The event table has one part per start month, the
    link table one part per start month of the linked event (plus a part for
    links to missing events); a version may reuse the month folders of an
    earlier one, so a sync that touches a few months writes only those
    months. The category table is small and stored whole.
    """

    def __init__(self, spark: SparkSession, root: str, derived: Sequence[DerivedTable] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.derived = derived

    def version_dir(self, version: int) -> str:
        """Folder of a committed version."""
        return self.commits()[version]["folder"]

    def commits(self) -> dict[int, Row]:
        """The commit record of every version; of two for one version the first folder name counts."""
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["version"]: r for r in sorted(rows, key=lambda r: (r["version"], r["folder"]), reverse=True)}

    def committed(self) -> set[int]:
        return set(self.commits())

    def latest(self) -> int | None:
        done = self.committed()
        return max(done) if done else None

    def manifest(self, version: int) -> dict[str, dict[str, str]]:
        """table -> part -> folder (one row per part: bounded by the number of months)."""
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.version_dir(version)}/{MANIFEST}").collect()
        out: dict[str, dict[str, str]] = {}
        for r in rows:
            out.setdefault(r["table_name"], {})[r["part"]] = r["path"]
        return out

    def _check(self, version: int | None) -> int:
        v = self.latest() if version is None else version
        if v is None or v not in self.committed():
            raise FileNotFoundError(f"no committed version {version!r} under {self.root}")
        return v

    def read(self, version: int | None = None) -> CalendarTables:
        v = self._check(version)
        parts = self.manifest(v)
        return CalendarTables(
            self._read_months(parts.get(S.EVENT_TABLE, {}).values()),
            self.spark.read.schema(S.CALENDAR_CATEGORY).parquet(parts[S.CATEGORY_TABLE][WHOLE_TABLE]),
            self._read_months(parts.get(S.LINK_TABLE, {}).values(), S.EVENT_CATEGORY_LINK),
        )

    def read_event_months(self, version: int, months: set[str]) -> DataFrame:
        """Only the given start-month parts of a version's event table."""
        parts = self.manifest(self._check(version)).get(S.EVENT_TABLE, {})
        return self._read_months([path for m, path in parts.items() if m in months])

    def read_link_months(self, version: int, months: set[str]) -> DataFrame:
        """Links of events starting in the given months (NULL_MONTH: links to missing events)."""
        parts = self.manifest(self._check(version)).get(S.LINK_TABLE, {})
        return self._read_months([path for m, path in parts.items() if m in months], S.EVENT_CATEGORY_LINK)

    def read_events_starting(self, version: int, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        """Events starting in [lo, hi), reading only the month folders that can hold them."""
        months, day = set(), dt.date(lo.year, lo.month, 1)
        while dt.datetime(day.year, day.month, 1) < hi:
            months.add(f"{day.year:04d}-{day.month:02d}")
            day = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
        return self.read_event_months(version, months).where(TM.in_range("start_date", lo, hi))

    def _read_months(self, paths, schema: T.StructType = S.CALENDAR_EVENT) -> DataFrame:
        paths = sorted(paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Each path is one month's folder, read as a root: no layout column.
        return self.spark.read.schema(schema).parquet(*paths)

    def read_extra(self, version: int, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.version_dir(version)}/{name}")

    def read_record(self, version: int, name: str, schema: T.StructType, months: set[str] | None = None) -> DataFrame:
        """All rows of a record up to a version, or those of some months; none if nothing was recorded."""
        parts = self.manifest(version).get(name, {})
        return self._read_months([path for m, path in parts.items() if months is None or m in months], schema)

    def start(self, stored: CalendarTables) -> None:
        """Commit the tables that a state with derived tables starts from as version 0, if it has no version yet."""
        if self.derived and self.latest() is None:
            self.write(0, stored, by_month=True)

    def restore(self, version: int, as_of: dt.datetime | None = None, writer: str = "restore") -> int:
        """Commit the tables and records of an earlier version as the latest one; returns its number.

        Nothing is rewritten: the new version names the earlier one's folders. Derived tables go on
        from the latest version and take the return as a change made at ``as_of``.
        """
        latest = self._check(None)
        now, then = self.manifest(latest), self.manifest(self._check(version))
        folder = f"{self.root}/v={latest + 1}-{uuid.uuid4().hex}"
        parts = {name: part for name, part in then.items() if not name.startswith(DERIVED)}
        parts |= {name: part for name, part in now.items() if name.startswith(DERIVED)}
        months = {m for name in (S.EVENT_TABLE, S.LINK_TABLE) for m in {**now.get(name, {}), **then.get(name, {})}
                  if now.get(name, {}).get(m) != then.get(name, {}).get(m)}
        sides = [self.read(v)._replace(events=self.read_event_months(v, months), links=self.read_link_months(v, months))
                 for v in (latest, version)]
        self._derive(parts, folder, latest, Change(latest + 1, as_of, *sides))
        self._commit(latest + 1, folder, parts, writer)
        return latest + 1

    def row_counts(self) -> DataFrame:
        """Rows of each stored table in every committed version. Columns: version, table_name, row_count.

        Version 0, the tables a stream started from, is not counted.
        """
        counts = self.spark.createDataFrame([], "version long, table_name string, row_count long")
        for version in sorted(self.committed() - {0}):
            for name, table in zip(S.STORED_TABLES, self.read(version)):
                counts = counts.union(table.agg(F.count("*").alias("n")).select(F.lit(version).cast("long"), F.lit(name), "n"))
        return counts

    def write(self, version: int, tables: CalendarTables, extra: dict[str, DataFrame] | None = None,
              base_version: int | None = None, event_months: set[str] | None = None, writer: str = "sync",
              records: dict[str, DataFrame | MonthRows] | None = None, as_of: dt.datetime | None = None,
              by_month: bool = False, altered: DataFrame | None = None) -> bool:
        """Write and commit a version; a version already committed is left alone.

        With ``base_version`` and ``event_months``, ``tables.events`` holds the
        new rows of those start months only and ``tables.links`` the links of
        those months and of missing events; the other months of both tables
        are taken over from the base version without being rewritten, and so are
        its records, to which ``records`` adds rows or months. Returns
        True when this call committed the version, and fails if another writer
        committed the same one meanwhile. ``writer`` is kept in the commit record.
        ``as_of`` is the time of the change for derived tables, which need it after the first version.
        Events that come in few, large partitions are written ``by_month`` from these, without a shuffle.
        ``altered`` holds the ids of all events that may differ from the base version, if known: derived
        tables then look at no others.
        """
        if version in self.committed():
            return False
        folder = f"{self.root}/v={version}-{uuid.uuid4().hex}"
        for name, df in (extra or {}).items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        base = {} if base_version is None else self.manifest(base_version)
        parts = {name: part for name, part in base.items() if name not in S.STORED_TABLES}
        for name, new in (records or {}).items():
            self._write_record(parts, folder, version, name, new)
        event_path = f"{folder}/{S.EVENT_TABLE}"
        write_event_table(tables.events, event_path, by_month)
        link_path = f"{folder}/{S.LINK_TABLE}"
        _write_link_months(self.spark, tables.links, event_path, link_path, by_month)
        category_path = f"{folder}/{S.CATEGORY_TABLE}"
        tables.categories.select(*S.CATEGORY_COLUMNS).write.mode("overwrite").parquet(category_path)
        written = {S.EVENT_TABLE: _written_month_parts(self.spark, event_path),
                   S.LINK_TABLE: _written_month_parts(self.spark, link_path, S.EVENT_CATEGORY_LINK)}
        if self.derived:
            none = [self.spark.createDataFrame([], S.STORED_SCHEMAS[name]) for name in S.STORED_TABLES]
            before = CalendarTables(*none) if base_version is None else CalendarTables(
                self.read_event_months(base_version, event_months or set()), self.read(base_version).categories,
                self.read_link_months(base_version, (event_months or set()) | {NULL_MONTH}))
            after = CalendarTables(self._read_months(written[S.EVENT_TABLE].values()),
                                   self.spark.read.schema(S.CALENDAR_CATEGORY).parquet(category_path),
                                   self._read_months(written[S.LINK_TABLE].values(), S.EVENT_CATEGORY_LINK))
            if altered is None:
                self._derive(parts, folder, base_version, Change(version, as_of, before, after))
            else:
                listed = key_filter(altered, "event_id").persist()
                of_altered = lambda rows: split_listed(rows, listed, "event_id")[0]
                sides = [t._replace(events=of_altered(t.events), links=of_altered(t.links)) for t in (before, after)]
                self._derive(parts, folder, base_version, Change(version, as_of, *sides))
                listed.unpersist()
        else:
            self._check_derived(parts)
        for name, new in written.items():
            replaced = (event_months or set()) | ({NULL_MONTH} if name == S.LINK_TABLE else set())
            parts[name] = {m: p for m, p in base.get(name, {}).items() if m not in replaced} | new
        parts[S.CATEGORY_TABLE] = {WHOLE_TABLE: category_path}
        self._commit(version, folder, parts, writer)
        return True

    def write_altered(self, base_version: int, events: DataFrame, months: set[str], altered: DataFrame,
                      extra: dict[str, DataFrame] | None = None, writer: str = "sync", as_of: dt.datetime | None = None) -> bool:
        """Write and commit the version after ``base_version``, in which only the rows of a few events differ.

        ``events`` holds the rows of the start months ``months``, which no event leaves, as read from the base
        version; ``altered`` the ids of the events that may differ, few enough to broadcast. Links, categories
        and all other months are taken over from the base version. Otherwise like ``write``.
        """
        version = base_version + 1
        if version in self.committed():
            return False
        folder = f"{self.root}/v={version}-{uuid.uuid4().hex}"
        for name, df in (extra or {}).items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        parts = self.manifest(base_version)
        event_path = f"{folder}/{S.EVENT_TABLE}"
        write_event_table(events, event_path, by_month=True)
        written = _written_month_parts(self.spark, event_path)
        if self.derived:
            of_altered = lambda rows: rows.join(F.broadcast(altered), "event_id", "left_semi")
            before = CalendarTables(of_altered(self.read_event_months(base_version, months)), self.read(base_version).categories,
                                    of_altered(self.read_link_months(base_version, months | {NULL_MONTH})))
            after = before._replace(events=of_altered(self._read_months(written.values())))
            self._derive(parts, folder, base_version, Change(version, as_of, before, after))
        else:
            self._check_derived(parts)
        parts[S.EVENT_TABLE] = {m: p for m, p in parts.get(S.EVENT_TABLE, {}).items() if m not in months} | written
        self._commit(version, folder, parts, writer)
        return True

    def _check_derived(self, parts: dict[str, dict[str, str]]) -> None:
        if any(name.startswith(DERIVED) for name in parts):
            raise ValueError(f"the state under {self.root} has derived tables; name them when opening it")

    def _write_record(self, parts: dict[str, dict[str, str]], folder: str, version: int, name: str,
                      new: DataFrame | MonthRows) -> None:
        """Write a record's new rows and enter their folders in ``parts``."""
        path, earlier = f"{folder}/{name}", parts.get(name, {})
        if isinstance(new, MonthRows):
            rows = (new.rows.hint("rebalance", LAYOUT_COLUMN) if new.count is None
                    else new.rows.coalesce(new.count // TASK_NARROW_ROWS + 1))
            rows.write.mode("overwrite").partitionBy(LAYOUT_COLUMN).parquet(path)
            schema = T.StructType([f for f in new.rows.schema if f.name != LAYOUT_COLUMN])
            kept = {m: p for m, p in earlier.items() if m not in new.months}
            parts[name] = kept | _written_month_parts(self.spark, path, schema)
            return
        if len(earlier) >= RECORD_PARTS:
            new, earlier = new.unionByName(self._read_months(earlier.values(), new.schema)), {}
        new.write.mode("overwrite").parquet(path)
        parts[name] = {**earlier, str(version): path}

    def _derive(self, parts: dict[str, dict[str, str]], folder: str, base_version: int | None, change: Change) -> None:
        if self.derived and base_version is not None and change.as_of is None:
            raise ValueError("derived tables need the time of the change")
        for table in self.derived:
            self._write_record(parts, folder, change.version, table.name, table.update(self, base_version, change))

    def _commit(self, version: int, folder: str, parts: dict[str, dict[str, str]], writer: str) -> None:
        rows = [(name, m, p) for name in parts for m, p in sorted(parts[name].items())]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{MANIFEST}")
        self.spark.createDataFrame([(version, folder, writer)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits")
        if self.version_dir(version) != folder:
            raise RuntimeError(f"version {version} under {self.root} was committed by another writer at the same time")


# --- catalog lifecycle --------------------------------------------------------------

def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """A catalog namespace of its own, so temp views and other runs cannot shadow its tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> None:
    """Create the three stored tables in the catalog when absent.

    Each table lives at ``<location>/<name>``; creating again leaves existing
    tables and their rows untouched.
    """
    for name in S.STORED_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_qualified(name, database)} ({_ddl(S.STORED_SCHEMAS[name])}) "
                  f"USING parquet LOCATION '{location.rstrip('/')}/{name}'")


def drop_tables(spark: SparkSession, database: str | None = None) -> None:
    """Drop link, category and event tables, in that order; absent ones are skipped.

    The tables are external (created with a location), so their files stay.
    """
    for name in reversed(S.STORED_TABLES):
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(name, database)}")


def drop_database(spark: SparkSession, database: str) -> None:
    """Remove an empty namespace made by ``create_database``."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` RESTRICT")


def table_row_counts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per stored table that exists: table_name, row_count."""
    existing = {t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary}
    parts = [spark.table(_qualified(n, database)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count")
             for n in S.STORED_TABLES if n in existing]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
