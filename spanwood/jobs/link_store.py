"""A versioned table of undirected links that handles late-arriving and duplicate changes."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.operators import changes as feed
from spanwood.plans.overlap import run_concurrently
from spanwood.sources.versioned import VersionedTable


class LinkStore:
    """Manages the ``links`` and ``quarantine`` tables under one directory.

    The latest change per link by ``(changed_at, change_id)`` determines its state, so merges are
    idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.states = VersionedTable(
            spark, f"{path}/links", feed.STATE_SCHEMA, ("lo", "hi")
        )
        self.quarantine = VersionedTable(
            spark,
            f"{path}/quarantine",
            f"{feed.CHANGE_SCHEMA}, reason string",
            ["change_id"],
        )

    def start(self, edges: DataFrame) -> None:
        """Write the links in ``edges`` as the initial snapshot, unless one already exists."""
        if self.states.has(1) and not self.states.has(0):
            raise ValueError(
                f"{self.states.path} was started empty and holds changes already"
            )
        self.states.replace(feed.initial_states(edges), version=0)

    def links(self, version: int | None = None) -> DataFrame:
        """Return active links: ``lo``, ``hi``, ``weight`` and the ``change_id`` that set it."""
        return feed.active_links(self.states.read(version))

    def merge(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert one batch as ``version`` (by default the next) and return the updated states."""
        if version is None:
            version = self.states.latest() + 1
        rejected_df = feed.rejected_changes(changes)
        updates_df = feed.newer_states(self.states.read(version - 1), changes)
        upserted_df, _ = run_concurrently(
            changes.sparkSession,
            lambda: self.states.upsert(updates_df, version),
            lambda: self.quarantine.upsert(rejected_df, self.quarantine.latest() + 1),
        )
        return upserted_df

    def merge_backlog(self, changes: DataFrame, n_batches: int) -> None:
        """Merge a backlog in ``n_batches`` similar-sized ``logged_at`` ranges, committing each."""
        logged_sec = F.expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', logged_at)"
        )
        probabilities = [i / n_batches for i in range(1, n_batches)]
        quantiles = changes.select(logged_sec.alias("second")).approxQuantile(
            "second", probabilities, 0.01
        )
        for lower, upper in pairwise(
            [float("-inf"), *sorted(set(quantiles)), float("inf")]
        ):
            self.merge(changes.filter((logged_sec > lower) & (logged_sec <= upper)))
