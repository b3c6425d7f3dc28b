"""The state and log of one run of a refresh chain.

A chain loads several datasets one after the other. What a dataset's load logged is stored when it ends, so a run that
stopped can be repeated: datasets that were loaded are not loaded again, and the log is complete all the same. A dataset
that can't be loaded is left out, the others go on, and the run counts as incomplete until a repeat has loaded it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from stockyard.sources.sinks import path_exists

RUN_LOG_SCHEMA = "step string, table_name string, rows bigint, note string"


class Blocked(Exception):
    """A dataset can't be loaded now, for example because of misplaced files in its raw store."""


class ChainRun:
    """One run of a chain over a warehouse folder; ``run_id`` names it, for example by its day."""

    def __init__(self, spark: SparkSession, warehouse: str, chain: str, run_id: str):
        self.spark, self.chain, self.store = spark, chain, f"{warehouse}/runs/{chain}/{run_id}"
        self.rows: list[Row] = []
        self.blocked: list[str] = []
        self.errors = 0

    def add(self, step: str, table: str, rows: int | None, note: str = "") -> None:
        self.rows.append(Row(step=step, table_name=table, rows=rows, note=note))

    def dataset(self, name: str, load: Callable[[], None]) -> None:
        """Load one dataset, unless this run has done so before."""
        path, logged = f"{self.store}/{name}", len(self.rows)
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            self.rows += self.spark.read.schema(f"number int, {RUN_LOG_SCHEMA}").parquet(path).orderBy("number").drop("number").collect()
            return
        try:
            load()
        except Blocked as reason:
            self.add("dataset", name, None, f"left out: {reason}")
            self.blocked.append(name)
            return
        self.add("dataset", name, None, "loaded")
        rows = [(i, *row) for i, row in enumerate(self.rows[logged:])]
        self.spark.createDataFrame(rows, f"number int, {RUN_LOG_SCHEMA}").coalesce(1).write.mode("overwrite").parquet(path)

    def end(self) -> DataFrame:
        """The log, closed by the run's outcome: failing errors fail it, blocked datasets leave it incomplete."""
        outcome = "failed" if self.errors else "incomplete" if self.blocked else "succeeded"
        self.add("run", self.chain, self.errors, " without ".join([outcome, *filter(None, [", ".join(self.blocked)])]))
        return self.spark.createDataFrame(self.rows, RUN_LOG_SCHEMA)
