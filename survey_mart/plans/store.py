"""Where weekly runs keep their tables: staging, the five model tables and the records beside them.

A table is a list of Parquet folders, each written by one Spark job and never changed
afterwards. A version is one small file that lists the folders of every table; it appears
in one step, by a rename. Readers therefore see all tables of one version, never a mix, and
a run that stops before its version appears has changed nothing.

Writes made ``together`` become one version. A run that names itself also notes its
parameters before it changes anything, and what it has written after every step, so the
next start can finish it without repeating steps. One run at a time writes to a store.

With ``keep`` only that many newest versions can be read. A store may also start from
read-only base tables (``overlay``) and write only its own rows beside them.
"""

from __future__ import annotations

import copy
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from survey_mart.schemas import MODEL_TABLES, STAGING

LOAD_ID = "load_id"

# This many small folders of one table are merged into one.
MERGE_FOLDERS = 4

# Size of the files that a merge writes, at most.
FILE_BYTES = 128 << 20


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set one only in local mode)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="survey-mart-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, ascending; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str, private: bool = False) -> None:
    """Create a small file that appears whole or not at all, and never replaces another.

    A ``private`` one can be read by its owner only, where the file system knows owners.
    """
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    if private:
        fs.setPermission(draft, spark.sparkContext._jvm.org.apache.hadoop.fs.permission.FsPermission("600"))
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} exists already: another run wrote it")


def fixed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` computed once and stored: later actions read them, never recompute."""
    return df.checkpoint(eager=True)


class RunPaused(Exception):
    """The run was left open behind the step that ``pause_after`` names; the next start finishes it."""


class TableStore:
    """Staging, model tables and records under one root folder, published in versions."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None,
                 keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.keep = keep
        self.pause_after: str | None = None
        self._draft: dict | None = None
        self._made: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store", keep: int | None = None) -> TableStore:
        """A new, empty store in the shared scratch folder."""
        return cls(spark, f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}", keep=keep)

    def overlay(self, tables: dict[str, DataFrame]) -> None:
        """Start the named tables from read-only rows (which carry no load id)."""
        self.base.update(tables)

    # ---- versions ----------------------------------------------------------------------------

    def _logged(self) -> list[str]:
        """The store's version files and the notes of unfinished runs, oldest first."""
        return [n for n in names_in(self.spark, f"{self.root}/_versions") if n.endswith(".json")]

    def _load(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/_versions/{name}"))

    def _log(self, state: dict, kind: str) -> None:
        number = int((self._logged() or ["0"])[-1].partition("-")[0]) + 1
        path = f"{self.root}/_versions/{number:010d}-{kind}.json"
        create_text(self.spark, path, json.dumps(state))
        self._made.add(path)

    def _published(self) -> dict[int, str]:
        """Version number to file name, for the versions that can be read."""
        found = {int(n.rpartition("-v")[2][:-5]): n for n in self._logged() if "-v" in n}
        first = self._load(found[max(found)])["first"] if found else 0
        return {v: n for v, n in found.items() if v >= first}

    def versions(self) -> dict[int, dict | None]:
        """The versions that can be read, each with the parameters of the run that published it."""
        return {v: self._load(name)["run"] for v, name in sorted(self._published().items())}

    def _state(self, version: int | None = None) -> dict:
        if version is None and self._draft is not None:
            return self._draft
        known = self._published()
        if version is None and not known:
            return {"version": -1, "first": 0, "tables": {}}
        if version is not None and version not in known:
            raise ValueError(f"version {version} cannot be read; there are {sorted(known)}")
        return self._load(known[max(known) if version is None else version])

    def unfinished(self) -> dict | None:
        """The parameters of a run that stopped, unless something was published since."""
        names = self._logged()
        return self._load(names[-1])["run"] if names and names[-1].endswith("-open.json") else None

    @contextmanager
    def together(self, run: dict | None = None) -> Iterator[None]:
        """Publish all writes inside as one version when they end without an error, else none.

        ``run`` names a run by its parameters. They are stored first; opening a run that
        stopped with the same parameters goes on behind its last finished ``step``.
        """
        if self._draft is not None:
            yield
            return
        if run is not None and self.unfinished() == run:
            self._draft = self._load(self._logged()[-1])
        else:
            self._draft = {**copy.deepcopy(self._state()), "run": run, "done": {}}
            if run is not None:
                self._log(self._draft, "open")
        try:
            yield
            for name in self._draft["tables"]:
                self._merge_small(name)
            self.publish()
        finally:
            self._draft = None

    def step(self, name: str, write: Callable[[], int]) -> int:
        """Do one step of what is written together; returns its count, also if it was done before a stop."""
        done = self._draft["done"]
        if name not in done:
            done[name] = write()
            if self._draft["run"] is not None:
                self._log(self._draft, "open")
            if name == self.pause_after:
                raise RunPaused(name)
        return done[name]

    def publish(self) -> None:
        """Let readers see what was written together, as the next version of all tables."""
        state = self._draft
        state["version"] += 1
        if self.keep:
            state["first"] = max(state["first"], state["version"] - self.keep + 1)
        self._log(state, f"v{state['version']}")
        self._clean()

    def unused(self) -> list[str]:
        """Folders and files that no version needs any more, for a clean-up by their owner."""
        names = self._logged()
        kept = set(self._published().values()) | ({names[-1]} if names else set())
        needed = {part["folder"] for name in kept for table in self._load(name)["tables"].values()
                  for part in table["parts"]}
        folders = [f"{self.root}/{table}/{folder}" for table in names_in(self.spark, self.root)
                   if table != "_versions" for folder in names_in(self.spark, f"{self.root}/{table}")]
        return [f for f in folders if f not in needed] + [f"{self.root}/_versions/{n}" for n in names if n not in kept]

    def _clean(self) -> None:
        """Delete what is no longer used, as far as this store object wrote it itself."""
        if self.keep:
            for path in self._made.intersection(self.unused()):
                fs, p = _fs(self.spark, path)
                fs.delete(p, True)
                self._made.discard(path)

    # ---- reads -------------------------------------------------------------------------------

    def _table(self, name: str, version: int | None = None) -> dict:
        return self._state(version)["tables"].get(name, {"base": True, "parts": []})

    def exists(self, name: str) -> bool:
        table = self._table(name)
        return bool(table["parts"]) or (table["base"] and name in self.base)

    def schema_of(self, name: str) -> T.StructType:
        if name == "staging":
            return STAGING
        return T.StructType(list(MODEL_TABLES[name].fields) + [T.StructField(LOAD_ID, T.StringType())])

    def read(self, name: str, with_load_id: bool = False, excluding_load: str | None = None,
             version: int | None = None) -> DataFrame:
        """The table's rows, now or in an earlier version; an absent table reads as empty."""
        schema, table = self.schema_of(name), self._table(name, version)
        parts = []
        if name in self.base and table["base"]:
            given = self.base[name]
            parts.append(given.select(*[
                (F.col(f.name) if f.name in given.columns else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in schema.fields]))
        if table["parts"]:
            parts.append(self.spark.read.schema(schema).parquet(*[p["folder"] for p in table["parts"]]))
        if not parts:
            parts.append(self.spark.createDataFrame([], schema))
        df = parts[0]
        for more in parts[1:]:
            df = df.unionByName(more)
        if name == "staging":
            return df
        if excluding_load is not None:
            df = df.where(F.col(LOAD_ID).isNull() | (F.col(LOAD_ID) != excluding_load))
        return df if with_load_id else df.drop(LOAD_ID)

    def read_plain(self, name: str) -> DataFrame:
        """A table the store keeps beside the model (such as ``quarantine``), as written."""
        return self.spark.read.parquet(*[p["folder"] for p in self._table(name)["parts"]])

    def counts(self) -> dict[str, int]:
        return {name: self.read(name).count() for name in MODEL_TABLES}

    # ---- writes ------------------------------------------------------------------------------

    def _write(self, name: str, rows: DataFrame, loads: list[str | None]) -> dict:
        """Write a folder of rows, counted while they are written, so they are computed once."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        seen = Observation(f"rows-{uuid.uuid4().hex}")
        self._made.add(folder)
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        return {"folder": folder, "rows": int(seen.get["rows"]), "loads": loads}

    def _without_load(self, name: str, load_id: str) -> list[dict]:
        """The table's folders without the rows of one load."""
        kept = []
        for part in self._table(name)["parts"]:
            others = [x for x in part["loads"] if x != load_id]
            if others == part["loads"]:
                kept.append(part)
            elif others:
                rows = self.spark.read.parquet(part["folder"])
                kept.append(self._write(name, rows.where(~F.col(LOAD_ID).eqNullSafe(load_id)), others))
        return kept

    def write_rows(self, name: str, rows: DataFrame, load_id: str | None = None) -> int:
        """Add ``rows`` to a table and return how many were written.

        Without a load id the rows are appended; with one they also replace what that load
        wrote before. The rows may be computed from the table itself.
        """
        with self.together():
            part = self._write(name, rows.withColumn(LOAD_ID, F.lit(load_id).cast("string")), [load_id])
            parts = self._table(name)["parts"] if load_id is None else self._without_load(name, load_id)
            self._draft["tables"][name] = {"base": self._table(name)["base"],
                                           "parts": parts + [part] if part["rows"] or name not in MODEL_TABLES else parts}
        return part["rows"]

    def replace(self, name: str, rows: DataFrame, keep_if_empty: bool = False) -> int:
        """Replace a whole table, possibly by rows computed from it.

        With ``keep_if_empty`` an empty result leaves the current table untouched.
        Returns the number of rows of the new table (0 when kept).
        """
        if name in MODEL_TABLES and LOAD_ID not in rows.columns:
            rows = rows.withColumn(LOAD_ID, F.lit(None).cast("string"))
        with self.together():
            loads = [None]
            if name in MODEL_TABLES:
                loads = sorted({x for p in self._table(name)["parts"] for x in p["loads"]} | {None}, key=str)
            part = self._write(name, rows, loads)
            if part["rows"] or not keep_if_empty:
                self._draft["tables"][name] = {"base": False, "parts": [part]}
        return part["rows"]

    def _merge_small(self, name: str) -> None:
        """Merge the newest folders of a table while the one before is not much larger than they are together.

        A table has thus few folders however often it is written, and a large one is seldom rewritten.
        """
        table = self._draft["tables"][name]
        parts, start, total = table["parts"], len(table["parts"]), 0
        while start and (not total or parts[start - 1]["rows"] <= 2 * total):
            start -= 1
            total += parts[start]["rows"]
        small = parts[start:]
        if len(small) < MERGE_FOLDERS:
            return
        size = sum(fs.getContentSummary(p).getLength() for fs, p in (_fs(self.spark, s["folder"]) for s in small))
        rows = self.spark.read.parquet(*[s["folder"] for s in small]).coalesce(size // FILE_BYTES + 1)
        loads = list(dict.fromkeys(x for s in small for x in s["loads"]))
        table["parts"] = parts[:start] + [self._write(name, rows, loads)]

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Start the store from existing tables (their rows carry no load id)."""
        with self.together():
            for name, df in tables.items():
                self.replace(name, df)

    def append_plain(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table the store keeps beside the model, as they are."""
        with self.together():
            parts = self._table(name)["parts"] + [self._write(name, rows, [None])]
            self._draft["tables"][name] = {"base": False, "parts": parts}
