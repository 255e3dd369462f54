"""A checkpointed spanning forest job that a later application can resume after any interruption."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanwood.functions.edges import EDGE_ORDER
from spanwood.graph import EDGE_COLUMNS
from spanwood.operators.contraction import Contraction, RoundStats
from spanwood.operators.edges import deduplicate_edges
from spanwood.operators.forest import (
    FOREST_COLUMNS,
    SpanningForest,
    to_contraction_input,
)
from spanwood.plans.ordering import with_rank
from spanwood.plans.scratch import SizedTable, scratch_scope
from spanwood.sources import files

log = logging.getLogger(__name__)


class ResumableForest:
    """Computes the minimum spanning forest of ``edges``, checkpointing each step to ``progress``.

    The first step ranks the edges and each later step is a contraction round. A step writes its
    tables under new names and then commits a small manifest; tables without one are ignored. The
    forest is published to ``output`` only when complete. Each manifest stores a checksum of the
    edge rows, so checkpoints from different input data are rejected regardless of the source path.
    """

    def __init__(self, edges: DataFrame, progress: str, output: str):
        self.spark = edges.sparkSession
        self.edges = edges
        self.progress = progress
        self.output = output
        self._input = _checksum(edges)

    def run(self, max_steps: int | None = None) -> bool:
        """Resume from the last checkpoint for at most ``max_steps``. Return True once published."""
        steps = self._saved_steps()
        if files.exists(self.spark, self.output):
            if not steps:
                raise FileExistsError(
                    f"{self.output} exists, but is not the result of this run"
                )
            return True
        log.info("starting after %d saved steps", len(steps))
        last_step = None if max_steps is None else len(steps) + max_steps
        while len(steps) != last_step:
            forest = self._restore(steps) if len(steps) > 1 else None
            if forest and forest.contraction.finished:
                with files.publishing(self.spark, self.output) as staging_path:
                    forest.edges.select(*FOREST_COLUMNS).write.parquet(staging_path)
                return True
            with scratch_scope():
                steps.append(self._save(len(steps), self._next_step(steps, forest)))
        return False

    def _next_step(
        self, steps: list[dict], forest: SpanningForest | None
    ) -> dict[str, Any]:
        tables_dir = f"{self.progress}/tables"
        if not steps:
            deduplicated_df = deduplicate_edges(self.edges).select(*FOREST_COLUMNS)
            return {
                "ranked": _table_metadata(
                    with_rank(deduplicated_df, EDGE_ORDER, keep_in=tables_dir)
                )
            }
        if forest:
            edges = forest.contraction.remainder.df
        else:
            edges = to_contraction_input(self._open(steps[0]["ranked"]).df)
        contraction = Contraction.begin(edges, tables_dir)
        tables = {
            "merges": _table_metadata(contraction.levels[0]),
            "remainder": _table_metadata(contraction.remainder),
        }
        return {**tables, "rounds": contraction.rounds}

    def _restore(self, steps: list[dict]) -> SpanningForest:
        levels = tuple(self._open(step["merges"]) for step in steps[1:])
        rounds = tuple(
            RoundStats(*stats) for step in steps[1:] for stats in step["rounds"]
        )
        contraction = Contraction(levels, rounds, self._open(steps[-1]["remainder"]))
        return SpanningForest(self._open(steps[0]["ranked"]), contraction)

    def _save(self, step_index: int, step: dict[str, Any]) -> dict:
        manifest = {"input": self._input, **step}
        files.write_json(
            self.spark, f"{self.progress}/steps/{step_index:04d}.json", manifest
        )
        return manifest

    def _open(self, metadata: dict) -> SizedTable:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        df = reader.parquet(f"{self.progress}/tables/{metadata['name']}")
        return SizedTable(df, metadata["rows"], metadata["totals"])

    def _saved_steps(self) -> list[dict]:
        steps_dir = f"{self.progress}/steps"
        names = files.list_children(self.spark, steps_dir)
        steps = [files.read_json(self.spark, f"{steps_dir}/{name}") for name in names]
        if any(step["input"] != self._input for step in steps):
            raise ValueError(
                f"{self.progress} holds the progress of a run on other input rows"
            )
        return steps


def _table_metadata(table: SizedTable) -> dict[str, Any]:
    schema = table.df.schema.jsonValue()
    return {
        "name": table.folder.name,
        "schema": schema,
        "rows": table.rows,
        "totals": table.totals,
    }


def _checksum(edges: DataFrame) -> str:
    """Compute an order-independent checksum (row count and sum of row hashes) in one scan."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*EDGE_COLUMNS, *map(F.isnull, EDGE_COLUMNS)).cast(
        "decimal(38)"
    )
    return ":".join(map(str, edges.agg(F.count("*"), F.sum(row_hash)).first()))
