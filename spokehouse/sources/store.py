"""Parquet table store for the staging area and the warehouse.

Parquet files cannot be updated in place, so every table is a folder of *generations*:

* a **replace** writes a complete new generation folder, then points the table at it;
* an **append** writes one batch into the current generation, as partition ``batch=<run>``
  with dynamic partition overwrite, so a retried batch replaces its own earlier attempt;
* a table becomes visible only through a **commit**: one row group appended to the
  journal, which also carries the audit-log rows. A loader commits its data together with
  its "finished" log row, so data and log never disagree, and a batch that was written but
  not committed stays invisible.

The journal is a Parquet dataset written by Spark, so the store works on any file system
Spark can write to. It is read once when the store opens; one process writes at a time.

A correction may replace some **months** of an append table: it writes their rows anew in a batch of
its own, and readers then skip what earlier batches hold of these months.

Replaced copies stay on disk as the tables' history until ``clean_up`` removes them. It removes
only what the same store object has written, never what it merely finds in the folder.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

JOURNAL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("generation", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("status", T.ShortType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

LOG_TABLE = "logs"
STARTED, FINISHED = 2, 3


@dataclass
class TableState:
    generation: str = ""
    batches: set[int] = field(default_factory=set)
    # For each corrected month the batch that replaced it; earlier batches don't count for it.
    months: dict[str, int] = field(default_factory=dict)
    # The largest date of each batch that has rows, for tables with a date column to watch.
    last_dates: dict[int, dt.date] = field(default_factory=dict)


@dataclass
class Run:
    run: int
    load_date: dt.date
    finished: bool = False
    done: set[str] = field(default_factory=set)


class TableStore:
    """Tables under ``root``, each with a schema; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 partitions: dict[str, tuple[str, ...]] | None = None,
                 dates: dict[str, str] | None = None,
                 unfold: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        # Extra string partition columns of append tables, below the batch partition.
        self.partitions = dict(partitions or {})
        # The date column of append tables whose largest date is to be known without a scan.
        self.dates = dict(dates or {})
        # How to make the rows of a table whose files keep several rows as one.
        self.unfold = dict(unfold or {})
        self.tables: dict[str, TableState] = {}
        self.runs: list[Run] = []
        # Every generation a table was pointed at, in commit order: (table, run, generation).
        self.history: list[tuple[str, int | None, str]] = []
        self.seq = 0
        # What this object has written: folders it began, and batches by their folder.
        self._folders: set[tuple[str, str]] = set()
        self._written: dict[tuple[str, str], set[int]] = {}
        self._in_use: list[set[tuple[str, str]]] = []
        self._loads = 0
        self._lock = threading.Lock()
        self._load_journal()

    # ------------------------------------------------------------------ journal
    @property
    def journal_path(self) -> str:
        return f"{self.root}/_journal"

    def journal(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(JOURNAL_SCHEMA).parquet(self.journal_path)
        except AnalysisException:
            return None

    def _load_journal(self) -> None:
        frame = self.journal()
        if frame is None:
            return
        meta = frame.where(F.col("kind") != "log").orderBy("seq").collect()
        logs = (frame.where(F.col("kind") == "log").groupBy("run", "table_name", "generation")
                .agg(F.max("status").alias("status")).collect())
        self.seq = frame.agg(F.max("seq")).first()[0] or 0
        for row in meta:
            self._apply(row.asDict())
        log_gen = self.tables.get(LOG_TABLE, TableState()).generation
        by_run = {r.run: r for r in self.runs}
        for row in logs:
            if row.status == FINISHED and row.generation == log_gen and row.run in by_run:
                by_run[row.run].done.add(row.table_name)

    def _apply(self, entry: dict) -> None:
        kind = entry["kind"]
        if kind == "generation":
            self.tables[entry["table_name"]] = TableState(entry["generation"] or "")
            self.history.append((entry["table_name"], entry.get("run"), entry["generation"] or ""))
        elif kind == "batch":
            state = self.tables.setdefault(entry["table_name"], TableState())
            if state.generation == entry["generation"]:
                state.batches.add(entry["batch"])
                if entry.get("text"):
                    state.last_dates[entry["batch"]] = dt.date.fromisoformat(entry["text"])
        elif kind == "months":
            state = self.tables[entry["table_name"]]
            state.months.update(dict.fromkeys(entry["text"].split(","), entry["batch"]))
        elif kind == "run":
            self.runs.append(Run(entry["run"], entry["load_date"]))
        elif kind == "run_end":
            for r in self.runs:
                if r.run == entry["run"]:
                    r.finished = True
        elif kind == "log" and entry.get("status") == FINISHED and self.runs:
            if self.runs[-1].run == entry.get("run"):
                self.runs[-1].done.add(entry["table_name"])

    def commit(self, entries: list[dict]) -> None:
        """Append journal entries in one write, then apply them to the in-memory state."""
        if not entries:
            return
        with self._lock:
            self._commit(entries)

    def _commit(self, entries: list[dict]) -> None:
        rows = []
        for entry in entries:
            self.seq += 1
            full = {f.name: None for f in JOURNAL_SCHEMA.fields}
            full.update(entry)
            full["seq"] = self.seq
            rows.append(full)
        # An Arrow table reaches Spark without a Python worker, which would take longer than the write.
        frame = self.spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(JOURNAL_SCHEMA)), JOURNAL_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(self.journal_path)
        for row in rows:
            self._apply(row)

    # ------------------------------------------------------------------ runs and log
    def last_run(self) -> Run | None:
        return self.runs[-1] if self.runs else None

    def begin_run(self, load_date: dt.date) -> tuple[Run, list[dict]]:
        """Start a run for ``load_date``; returns it and the entry that records it."""
        run_id = (max((r.run for r in self.runs), default=0)) + 1
        return Run(run_id, load_date), [{"kind": "run", "run": run_id, "load_date": load_date}]

    def log_entry(self, run: Run, table_name: str, status: int, at: dt.datetime,
                  text: str = "") -> dict:
        return {"kind": "log", "run": run.run, "table_name": table_name.strip(),
                "generation": self.generation(LOG_TABLE), "status": status, "at": at,
                "load_date": run.load_date, "text": text}

    def logs(self) -> DataFrame:
        """The audit log of the current log generation: (date, table_name, status, text)."""
        frame = self.journal()
        if frame is None:
            return self.spark.createDataFrame([], self.schemas[LOG_TABLE])
        gen = self.generation(LOG_TABLE)
        rows = frame.where((F.col("kind") == "log") & (F.col("generation") == F.lit(gen)))
        return rows.select(F.col("at").alias("date"), "table_name", "status", "text")

    # ------------------------------------------------------------------ tables
    def generation(self, table: str) -> str:
        return self.tables.get(table, TableState()).generation

    def batches(self, table: str) -> set[int]:
        return set(self.tables.get(table, TableState()).batches)

    def _path(self, table: str, generation: str) -> str:
        return f"{self.root}/{table}/{generation}"

    def read_generation(self, table: str, generation: str) -> DataFrame:
        """A replaced table as it was in one of its generations."""
        if not generation:
            return self.empty(table)
        return self.spark.read.schema(self.schemas[table]).parquet(self._path(table, generation))

    def empty(self, table: str) -> DataFrame:
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schemas[table].fields]
        return self.spark.range(0).select(columns)

    def read(self, table: str) -> DataFrame:
        """The committed content of a table as its files hold it (empty if it was never written)."""
        state = self.tables.get(table)
        if state is None or not state.generation:
            return self.empty(table)
        path = self._path(table, state.generation)
        schema = self.schemas[table]
        if state.generation.startswith("a-"):
            if not state.batches:
                return self.empty(table)
            frame = self.spark.read.schema(self._batch_schema(table)).parquet(path)
            keep = F.col("batch").isin(sorted(state.batches))
            for since in set(state.months.values()):
                months = [month for month, batch in state.months.items() if batch == since]
                keep &= (F.col("batch") >= since) | ~F.col(self.partitions[table][0]).isin(months)
            return frame.where(keep)
        return self.spark.read.schema(schema).parquet(path)

    def unfolded(self, table: str, frame: DataFrame) -> DataFrame:
        """The rows of a table from what its files hold."""
        return self.unfold[table](frame) if table in self.unfold else frame

    def _batch_schema(self, table: str) -> T.StructType:
        extra = [T.StructField(c, T.StringType()) for c in self.partitions.get(table, ())]
        return T.StructType(self.schemas[table].fields + [T.StructField("batch", T.LongType())]
                            + extra)

    def write_generation(self, table: str, frame: DataFrame, run: Run) -> list[dict]:
        """Write ``frame`` as a complete new generation; returns the entry that commits it."""
        generation = f"r-{uuid.uuid4().hex[:16]}"
        self._folders.add((table, generation))
        schema = self.schemas[table]
        frame.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
            "errorifexists").parquet(self._path(table, generation))
        return [{"kind": "generation", "table_name": table, "generation": generation,
                 "run": run.run}]

    def last_date(self, table: str) -> dt.date | None:
        """The largest date of an append table, as its batches recorded it."""
        return max(self.tables.get(table, TableState()).last_dates.values(), default=None)

    def batches_since(self, table: str, day: dt.date) -> list[int]:
        """The batches of an append table that reach ``day`` or a later one, as they recorded it."""
        return sorted(b for b, last in self.tables.get(table, TableState()).last_dates.items() if last >= day)

    def write_batch(self, table: str, frame: DataFrame, run: Run) -> list[dict]:
        """Write ``frame`` as batch ``run`` of an append table; returns the commit entries.

        Rewriting the same batch replaces it, so a retried load cannot duplicate rows.
        """
        entries = []
        generation = self.generation(table)
        if not generation.startswith("a-"):
            generation = f"a-{uuid.uuid4().hex[:16]}"
            self._folders.add((table, generation))
            entries.append({"kind": "generation", "table_name": table,
                            "generation": generation, "run": run.run})
        self._written.setdefault((table, generation), set()).add(run.run)
        last = self._write_rows(table, generation, frame.withColumn("batch", F.lit(run.run)))
        entries.append({"kind": "batch", "table_name": table, "generation": generation,
                        "batch": run.run, "run": run.run, "text": last and last.isoformat()})
        return entries

    def _write_rows(self, table: str, generation: str, frame: DataFrame) -> dt.date | None:
        """Write rows of an append table; returns their largest date if the table has one to watch."""
        parts = self.partitions.get(table, ())
        if parts:
            # A month's files grow with its rows and not with the tasks; large months are split.
            frame = frame.hint("rebalance", *parts)
        cols = [F.col(f.name).cast(f.dataType) for f in self.schemas[table].fields]
        rows = frame.select(*cols, F.col("batch").cast("long"), *[F.col(c).cast("string") for c in parts])
        seen = Observation()
        if table in self.dates:
            # After the shuffle: if that turns out empty, Spark drops what lies before it, observations too.
            rows = rows.observe(seen, F.max(self.dates[table]).alias("last"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", *parts).parquet(self._path(table, generation)))
        return seen.get["last"] if table in self.dates else None

    def replace_months(self, table: str, frame: DataFrame, months: list[str], run: Run) -> list[dict]:
        """Write ``frame`` as all rows that ``months`` of an append table hold from now on."""
        entries = self.write_batch(table, frame, run)
        if months:
            entries.append({"kind": "months", "table_name": table, "batch": run.run, "run": run.run,
                            "generation": entries[-1]["generation"], "text": ",".join(sorted(months))})
        return entries

    def rewrite_batches(self, table: str, frame: DataFrame, run: Run) -> list[dict]:
        """Write ``frame``, read from an append table and changed, as a new copy with the same batches."""
        generation, batches = f"a-{uuid.uuid4().hex[:16]}", self.batches(table)
        self._folders.add((table, generation))
        self._written[(table, generation)] = set(batches)
        self._write_rows(table, generation, frame)
        common = {"table_name": table, "generation": generation, "run": run.run}
        last = self.last_date(table)
        return [{"kind": "generation", **common}, *[
            {"kind": "batch", "batch": b, "text": last and last.isoformat(), **common} for b in sorted(batches)]]

    def read_batch(self, table: str, run: Run, pending: list[dict]) -> DataFrame:
        """Read batch ``run`` of a table written in this run but perhaps not committed yet."""
        generation = next((e["generation"] for e in pending if e["kind"] == "batch"
                           and e["table_name"] == table), self.generation(table))
        frame = self.spark.read.schema(self._batch_schema(table)).parquet(
            self._path(table, generation))
        return frame.where(F.col("batch") == run.run)

    def reset_entries(self, tables: list[str], run: Run | None = None) -> list[dict]:
        """Entries that point each table at a new, empty generation."""
        return [{"kind": "generation", "table_name": t,
                 "generation": f"l-{uuid.uuid4().hex[:16]}" if t == LOG_TABLE else "",
                 "run": run.run if run else None} for t in tables]

    # ------------------------------------------------------------------ removal
    @contextmanager
    def load(self) -> Iterator[None]:
        """While a load runs, what it has written but not committed yet is kept."""
        with self._lock:
            self._loads += 1
        try:
            yield
        finally:
            with self._lock:
                self._loads -= 1

    @contextmanager
    def reading(self) -> Iterator[None]:
        """Keep the present copies of all tables until a reader is done with them."""
        with self._lock:
            used = {(table, state.generation) for table, state in self.tables.items()}
            self._in_use.append(used)
        try:
            yield
        finally:
            with self._lock:
                self._in_use.remove(used)

    def clean_up(self) -> list[str]:
        """Delete replaced copies of tables and months, and what stopped loads left; returns the
        deleted folders.

        Copies that a reader or a running load still uses stay until the next clean-up. So does everything
        that another store object wrote, for example in an earlier session: an object deletes only
        its own files.
        """
        with self._lock:
            replaced = []
            committed = {(table, generation) for table, _, generation in self.history}
            used = set().union(*self._in_use)
            for table, generation in sorted(self._folders | set(self._written)):
                key, state = (table, generation), self.tables.get(table, TableState())
                if key in used or (self._loads and key not in committed):
                    continue
                if generation != state.generation:
                    if key in self._folders:
                        replaced.append(self._path(table, generation))
                        self._folders.remove(key)
                        self._written.pop(key, None)
                    continue
                for batch in sorted(self._written.get(key, ())):
                    folder = f"{self._path(table, generation)}/batch={batch}"
                    if batch in state.batches:
                        replaced += [f"{folder}/{self.partitions[table][0]}={month}"
                                     for month, since in state.months.items() if since > batch]
                    elif not self._loads:
                        replaced.append(folder)
            return [folder for folder in replaced if self._delete(folder)]

    def _delete(self, folder: str) -> bool:
        """Delete a folder on whatever file system it lies; False if it is not there."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def rows_stored(self, table: str) -> DataFrame:
        """One row with ``rows_stored``: the rows in all files kept for a table, replaced ones included."""
        try:
            files = self.spark.read.schema(self.schemas[table]).option("recursiveFileLookup", "true").parquet(
                f"{self.root}/{table}")
        except AnalysisException:
            files = self.empty(table)
        return self.unfolded(table, files).agg(F.count(F.lit(1)).alias("rows_stored"))
