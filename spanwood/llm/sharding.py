"""Size-balanced shards that can be rebalanced with little data movement.

Each record hashes to one of a few thousand fixed *virtual slots*, and a small versioned map assigns
each slot to a shard. Rebalancing measures the slot sizes and updates the map, so only records in
reassigned slots move. All record-level processing uses Spark's built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.plans.ordering import with_row_number
from spanwood.sources import files

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 8


def with_sharding_columns(docs: DataFrame) -> DataFrame:
    """Add the columns sharding needs besides ``doc_id``: ``size`` (bytes), ``group`` (text hash).

    A null text counts as 0 bytes. Columns with these names are replaced, and others pass through.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {"size": n_bytes + RECORD_OVERHEAD_BYTES, "group": F.xxhash64("text")}
    )


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: ``shards[slot]`` is the shard that stores the slot.

    Records in the same group share a slot, so each shard can be deduplicated independently. The
    exceptions are ``spread_groups``: skewed groups larger than a shard, salted with ``doc_id``.
    """

    version: int
    n_shards: int
    shards: list[int]
    spread_groups: list[int]

    @classmethod
    def even(cls, n_shards: int, n_slots: int = 4096) -> SlotMap:
        """Create version 0, assigning slots round-robin. The slot count is fixed from then on."""
        _check_shard_count(n_shards, n_slots)
        return cls(0, n_shards, [slot % n_shards for slot in range(n_slots)], [])

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a saved version, by default the latest. Other files in ``folder`` are ignored."""
        pattern = (
            r"[0-9]{10}\.json" if version is None else re.escape(_file_name(version))
        )
        names = [
            name
            for name in files.list_children(spark, folder)
            if re.fullmatch(pattern, name)
        ]
        if not names:
            raise FileNotFoundError(f"{folder} holds no such slot map")
        return cls(**files.read_json(spark, f"{folder}/{max(names)}"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``, raising ``FileExistsError`` if it already exists."""
        files.write_json(spark, f"{folder}/{_file_name(self.version)}", asdict(self))

    def assign(self, records: DataFrame) -> DataFrame:
        """Add or replace the ``virtual_slot`` and ``shard`` columns, without a shuffle.

        Every row gets both, even with a null id or text, and duplicate rows get the same values.
        """
        shards = F.split(F.lit(",".join(map(str, self.shards))), ",").cast("array<int>")
        return records.withColumns(
            {"virtual_slot": self._slot(), "shard": shards[self._slot()]}
        )

    def rebalanced(
        self, records: DataFrame, n_shards: int | None = None, tolerance: float = 0.001
    ) -> SlotMap:
        """Return the next version, balanced for ``records`` and optionally a new shard count.

        Slots move until any two shards differ by at most ``tolerance`` times the mean shard size,
        or by no more than any slot of the larger shard. With no records, only the slots of removed
        shards are reassigned.
        """
        n_shards = self.n_shards if n_shards is None else n_shards
        _check_shard_count(n_shards, len(self.shards))
        new_map = replace(self, version=self.version + 1, n_shards=n_shards)
        sizes = new_map.slot_bytes(records)
        target = sum(sizes) / n_shards
        if oversized_slots := [
            slot for slot, size in enumerate(sizes) if size > target
        ]:
            groups = records.filter(self._slot().isin(oversized_slots)).groupBy("group")
            # Safe to collect: fewer than ``n_shards`` groups can exceed the mean shard size.
            skewed = (
                groups.agg(F.sum("size").alias("size"))
                .filter(F.col("size") > target)
                .collect()
            )
            salted_groups = sorted(
                {*self.spread_groups, *(row["group"] for row in skewed)}
            )
            new_map = replace(new_map, spread_groups=salted_groups)
            sizes = new_map.slot_bytes(records)
        return replace(
            new_map, shards=_rebalance(self.shards, sizes, n_shards, tolerance * target)
        )

    def slot_bytes(self, records: DataFrame) -> list[int]:
        """Return the total ``size`` of each slot. Each task shuffles at most one row per slot."""
        totals = dict(records.groupBy(self._slot()).agg(F.sum("size")).collect())
        return [totals.get(slot) or 0 for slot in range(len(self.shards))]

    def _slot(self) -> Column:
        is_salted = F.col("group").isin(self.spread_groups)
        hashed = F.when(is_salted, F.xxhash64("group", "doc_id")).otherwise(
            F.xxhash64("group")
        )
        return F.pmod(hashed, len(self.shards)).cast("int")


def with_shard_row_numbers(df: DataFrame, output_col: str = "place") -> DataFrame:
    """Add gapless, zero-based row numbers per ``shard`` in slot order, computed in parallel."""
    ranked = with_row_number(
        df, ("shard", "virtual_slot", "group", "doc_id"), output_col
    ).df
    offsets = dict(ranked.groupBy("shard").agg(F.min(output_col)).collect())
    offsets_csv = ",".join(
        str(offsets.get(i, 0)) for i in range(max(offsets, default=0) + 1)
    )
    shard_offset = F.split(F.lit(offsets_csv), ",").cast("array<bigint>")[
        F.col("shard")
    ]
    return ranked.withColumn(output_col, F.col(output_col) - shard_offset)


def write_shards(
    docs: DataFrame, slot_map: SlotMap, path: str, overwrite: bool = False
) -> None:
    """Publish ``path/shard=<n>``, sorted by ``virtual_slot`` so slots can be read individually."""
    sort_cols = "shard", "virtual_slot", "doc_id"
    assigned = slot_map.assign(with_sharding_columns(docs))
    with files.publishing(docs.sparkSession, path, overwrite) as staging_path:
        partitioned = assigned.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        partitioned.write.partitionBy("shard").parquet(staging_path)


def _rebalance(
    shards: list[int], sizes: list[int], n_shards: int, max_gap: float
) -> list[int]:
    """Greedily move slots to the least loaded shard, picking the one that best closes the gap."""
    shards, loads = list(shards), [0] * n_shards
    shard_slots: list[set[int]] = [set() for _ in loads]

    def assign(slot: int, shard: int) -> None:
        shards[slot] = shard
        loads[shard] += sizes[slot]
        shard_slots[shard].add(slot)

    def find_slot_to_move(target_shard: int) -> int | None:
        for shard in sorted(range(n_shards), key=loads.__getitem__, reverse=True):
            gap = loads[shard] - loads[target_shard]
            if gap <= max_gap:
                return None
            if candidates := [
                slot for slot in shard_slots[shard] if 0 < sizes[slot] < gap
            ]:
                return min(
                    candidates, key=lambda slot: (abs(2 * sizes[slot] - gap), slot)
                )
        return None

    for slot in sorted(
        range(len(shards)), key=lambda i: (shards[i] >= n_shards, -sizes[i])
    ):
        retained = shards[slot] < n_shards
        assign(
            slot,
            (
                shards[slot]
                if retained
                else min(zip(loads, map(len, shard_slots), range(n_shards)))[-1]
            ),
        )
    while (
        slot := find_slot_to_move(target_shard := loads.index(min(loads)))
    ) is not None:
        shard_slots[shards[slot]].remove(slot)
        loads[shards[slot]] -= sizes[slot]
        assign(slot, target_shard)
    return shards


def _check_shard_count(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            f"{n_slots} slots make from 1 to {n_slots} shards, not {n_shards}"
        )


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
