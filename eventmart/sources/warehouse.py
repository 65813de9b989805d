"""The warehouse: tables that change together, run by run.

A run writes rows to folders of their own, the table's parts, and never touches older ones. After
each finished step, a small record in ``_log`` lists the parts of every table, and the record of a
finished run is what readers go by. So they always see all tables of one run, and a run that was
stopped goes on after its last finished step.

A record also has each part's rows and range of event times. The newest time of a table is known
without reading it, and parts that are too old for a reader are not opened.

Three kinds of tables keep what a run writes in proportion to what it changes:

* replaced as a whole, with a single part;
* keyed: a part has the new and changed rows. The older rows that they replace, and those that left, are
  copied to a list beside the parts, and readers pass over them. So only a load compares keys, not every reader;
* sums: a part has differences, which add up by key; rows whose sums are all 0 are gone.

After ``MOST_PARTS`` parts or ``MOST_REPLACED`` replaced rows, a table is written anew as one part. Folders that no record names, those of
runs given up, stay until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.operators.keys import MOST_BROADCAST, same_key, small, with_keys_of
from eventmart.operators.staging import latest_per_key
from eventmart.sources.lake import path_exists

LOG = "_log"
PART, GONE = "_part", "_gone"
MOST_PARTS = 32
MOST_REPLACED = MOST_BROADCAST


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the log's records, newest first."""
    if not path_exists(spark, f"{root}/{LOG}"):
        return []
    fs, folder = _path(spark, f"{root}/{LOG}")
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return sorted((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), reverse=True)


def _read_record(spark: SparkSession, root: str, number: int) -> dict:
    fs, path = _path(spark, f"{root}/{LOG}/{number:08d}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_record(spark: SparkSession, root: str, number: int, record: dict) -> None:
    """Write a record under another name first, so that it appears whole."""
    fs, path = _path(spark, f"{root}/{LOG}/{number:08d}.json")
    _, draft = _path(spark, f"{root}/{LOG}/{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(json.dumps(record).encode())
    out.close()
    if fs.exists(path) or not fs.rename(draft, path):
        raise RuntimeError(f"another run writes to {root}")


def _summed(rows: DataFrame, table: dict) -> DataFrame:
    """One row per key from the differences of all parts."""
    added = rows.groupBy(*table["keys"]).agg(*[F.sum(c).alias(c) for c in table["sums"]])
    return added.where(reduce(Column.__or__, [F.col(c) != 0 for c in table["sums"]]))


def _keyed(table: dict) -> bool:
    return bool(table["keys"]) and not table["sums"]


class Warehouse:
    """The tables as the newest finished run left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.record: dict = {"as_of": None, "finished": True, "steps": [], "tables": {}}
        for number in _numbers(spark, self.root):
            record = _read_record(spark, self.root, number)
            if record["finished"]:
                self.record = record
                break

    @property
    def as_of(self) -> str | None:
        """Time of the run whose tables these are."""
        return self.record["as_of"]

    def newest(self, name: str) -> int | None:
        """The greatest event time that a table was given, in epoch milliseconds; reads no data."""
        times = [part["last"] for part in self.record["tables"].get(name, {"parts": []})["parts"] if part["last"] is not None]
        return max(times, default=None)

    def read(self, name: str, since: int | None = None) -> DataFrame | None:
        """A table, or None if it was never written.

        With ``since``, parts without later event times are left out; rows up to that time may
        still be among the rest.
        """
        table = self.record["tables"].get(name)
        if table is None:
            return None
        parts = table["parts"]
        if since is not None:
            parts = [part for part in parts if part["last"] is not None and part["last"] > since] or parts[-1:]
        if table["sums"]:
            return _summed(self._parts(parts, table), table)
        return self._current(parts, table).drop(PART) if _keyed(table) else self._parts(parts, table)

    def differences(self, name: str) -> DataFrame | None:
        """All differences of a table of sums, not added up: several rows per key."""
        table = self.record["tables"].get(name)
        return None if table is None else self._parts(table["parts"], table)

    def _current(self, parts: list[dict], table: dict) -> DataFrame:
        """The rows of a keyed table's parts that no later part replaced, with their ``PART``."""
        rows = self._parts(parts, table)
        if "replaced" not in table:  # written before replaced rows were listed
            return latest_per_key(rows, table["keys"], [F.col(PART).desc()]).where(~F.col(GONE)).drop(GONE)
        if not table["replaced"]:
            return rows
        keys = [*table["keys"], PART]
        replaced = self._parts(table["replaced"], table).select(*[F.col(c).alias(f"_{c}") for c in keys])
        return rows.join(small(replaced, sum(part["rows"] for part in table["replaced"])), same_key(keys), "left_anti")

    def _parts(self, parts: list[dict], table: dict) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{part['path']}" for part in parts])


class Run(Warehouse):
    """A run at ``as_of``: it reads what it has written so far, readers don't until it is finished.

    If the newest run has the same time and was stopped, this one goes on with its tables and steps.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str):
        super().__init__(spark, root)
        numbers = _numbers(spark, self.root)
        self.number = numbers[0] if numbers else 0
        stopped = _read_record(spark, self.root, self.number) if numbers else self.record
        if stopped["finished"] or stopped["as_of"] != as_of:
            stopped = {"as_of": as_of, "finished": False, "steps": [], "tables": self.record["tables"]}
        self.record = json.loads(json.dumps(stopped))
        if not self.record["steps"]:
            for table in self.record["tables"].values():
                table |= {"came": [], "went": []}
        # Rows of keyed tables that the last ``add`` replaced or removed.
        self.left: dict[str, DataFrame] = {}

    def step(self, name: str, build: Callable[[], bool | None]) -> None:
        """Do a step unless it is done. One that returns False is left to be done again."""
        if name not in self.record["steps"] and build() is not False:
            self.record["steps"].append(name)
            self._log()

    def finish(self) -> None:
        """Show all tables of this run to readers at once."""
        self.record["finished"] = True
        self._log()

    def _log(self) -> None:
        self.number += 1
        _write_record(self.spark, self.root, self.number, self.record)

    def _written(self, name: str, rows: DataFrame, time: str | None) -> dict:
        path, seen = f"{name}/{uuid.uuid4().hex}", Observation()
        at = F.unix_millis(F.col(time)) if time else F.lit(None).cast("long")
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.min(at).alias("first"), F.max(at).alias("last")).write.parquet(f"{self.root}/{path}")
        return {"path": path, **{k: seen.get.get(k) for k in ("rows", "first", "last")}}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table anew; returns it."""
        self.record["tables"][name] = {"keys": [], "sums": [], "time": None, "count": 1, "schema": rows.schema.jsonValue(),
                                       "parts": [self._written(name, rows, None)]}
        return self.read(name)

    def add(self, name: str, rows: DataFrame, keys: Sequence[str] = (), sums: Sequence[str] = (), time: str | None = None,
            gone: DataFrame | None = None) -> DataFrame:
        """Add rows to a table of the kind that ``keys`` and ``sums`` say; returns the rows added.

        ``gone`` has the keys that leave a keyed table. ``time`` is the column with event times.
        """
        table = self.record["tables"].setdefault(name, {"keys": list(keys), "sums": list(sums), "time": time, "count": 0, "parts": [], "came": [], "went": []})
        keyed = _keyed(table)
        if keyed:
            if table["parts"] and "replaced" not in table:
                self._merge(name, table)
            table.setdefault("replaced", [])
            table["count"] += 1
            rows = rows.withColumn(PART, F.lit(table["count"]))
        table.setdefault("schema", rows.schema.jsonValue())
        part = self._written(name, rows, time)
        table["came"].append(part)
        added = self._parts([part], table)
        if keyed:
            self.left[name] = self._replaced(name, table, added, part["rows"], gone)
        if part["rows"] or not table["parts"]:
            table["parts"].append(part)
        if len(table["parts"]) > MOST_PARTS or sum(part["rows"] for part in table.get("replaced", [])) > MOST_REPLACED:
            self._merge(name, table)
        return added.drop(PART) if keyed else added

    def _replaced(self, name: str, table: dict, added: DataFrame, count: int, gone: DataFrame | None) -> DataFrame:
        """List the rows of earlier parts whose keys are added again or leave; returns them."""
        if not table["parts"]:
            return self._parts([], table).drop(PART)
        keys = added.select(*table["keys"])
        if gone is not None:
            left = gone.select(*table["keys"])
            keys, count = keys.union(left), count + left.count()
        replaced = self._written(f"{name}_replaced", with_keys_of(self._current(table["parts"], table), keys, table["keys"], count), None)
        if replaced["rows"]:
            table["replaced"].append(replaced)
            table["went"].append(replaced)
        return self._parts([replaced], table).drop(PART)

    def changes(self, name: str, given: int = 0) -> tuple[DataFrame, DataFrame]:
        """The rows that a keyed or growing table got in this run, without those of the first ``given`` loads, and the
        earlier rows that they replaced or that left."""
        table = self.record["tables"][name]
        return self._parts(table["came"][given:], table).drop(PART), self._parts(table["went"], table).drop(PART)

    def _merge(self, name: str, table: dict) -> None:
        """Write all parts of a table as one."""
        rows = self.read(name)
        if _keyed(table):
            rows = rows.withColumn(PART, F.lit(table["count"]))
        table |= {"schema": rows.schema.jsonValue(), "parts": [self._written(name, rows, table["time"])]}
        if _keyed(table):
            table["replaced"] = []
