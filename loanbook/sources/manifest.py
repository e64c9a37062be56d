"""Deliveries of several tables that appear in one step and add up.

The files of a delivery are written first, into folders that no reader knows.
One small manifest file then names them all. Readers go by the manifest files
alone, so they see all tables of a delivery or none, and a stopped delivery
leaves the target as it was:

    target/manifest/00000002.json       the second delivery: its id, folders and row counts
    target/data/<run>/loans/...         rows that a manifest file names

A manifest file is created under the next free number and never replaced. Of
two loads that started from the same state of the target, the second to finish
therefore fails before readers see anything of it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanbook.schema import SCHEMAS
from loanbook.sources.writers import _fs_path


@dataclass(frozen=True)
class Part:
    """One table of a delivery: where its rows lie, and how many were loaded and set aside."""

    path: str
    rows: int
    aside_path: str | None = None
    aside: int = 0


@dataclass(frozen=True)
class Delivery:
    name: str
    parts: dict[str, Part] = field(default_factory=dict)


class ConcurrentLoadError(RuntimeError):
    """Another load published a delivery meanwhile; load again to check against it."""


def _numbers(spark: SparkSession, target: str) -> list[int]:
    fs, folder = _fs_path(spark, f"{target}/manifest")
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())


class Target:
    """The state of a load target at one moment."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.next = 1
        self.deliveries: list[Delivery] = []
        if numbers := _numbers(spark, self.path):
            self.next = numbers[-1] + 1
            # A file that a stopped load left empty has no line and names nothing.
            lines = spark.read.text([f"{self.path}/manifest/{n:08d}.json" for n in numbers]).collect()
            entries = sorted((json.loads(r.value) for r in lines), key=lambda e: e["number"])
            self.deliveries = [Delivery(e["name"], {t: Part(**p) for t, p in e["parts"].items()}) for e in entries]

    def delivery(self, name: str) -> Delivery | None:
        return next((d for d in self.deliveries if d.name == name), None)

    def rows(self, table: str) -> int:
        return sum(d.parts[table].rows for d in self.deliveries if table in d.parts)

    def read(self, table: str) -> DataFrame:
        """All delivered rows of a table."""
        return self._read(table, [d.parts[table].path for d in self.deliveries if table in d.parts], SCHEMAS[table])

    def read_aside(self, table: str) -> DataFrame:
        """Rows of a table that were set aside, with the first ``rule`` that each breaks."""
        paths = [d.parts[table].aside_path for d in self.deliveries if table in d.parts and d.parts[table].aside]
        return self._read(table, paths, T.StructType([*SCHEMAS[table].fields, T.StructField("rule", T.StringType())]))

    def _read(self, table: str, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{p}" for p in paths])

    def new_folder(self) -> str:
        """A folder for the files of one delivery, relative to the target."""
        return f"data/{uuid.uuid4().hex}"

    def publish(self, delivery: Delivery) -> None:
        """Make all tables of ``delivery`` visible at once."""
        entry = {"number": self.next, "name": delivery.name, "parts": {t: vars(p) for t, p in delivery.parts.items()}}
        fs, path = _fs_path(self.spark, f"{self.path}/manifest/{self.next:08d}.json")
        if fs.exists(path):
            raise ConcurrentLoadError(f"{self.path}: delivery {self.next} was published by another load")
        out = fs.create(path, False)  # fails if the file exists
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rows of ``table`` in a load target, from all deliveries published so far."""
    return Target(spark, target).read(table)
