"""Filter a very large set of ``(owner, key)`` postings to those whose key has multiple owners.

Most keys have a single owner, so this is the only step that processes them all, and it is kept
cheap. Postings are shuffled as packed binary values, one row per *bucket* of keys, with four bytes
per key within a bucket. Truncating keys can cause collisions, which add false positives but never
drop a posting.

A key that repeats within an input chunk is known to be shared. Its postings bypass the key buckets
and are partitioned by owner, while its own bucket gets a single *sentinel* posting. This avoids
skew: even a key shared by every owner adds only one posting per chunk to its bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spanwood.llm.arrays import Batches, from_binary, run_offsets, to_binary

PACKED_SCHEMA = "bucket bigint, owners binary, keys binary"
POSTINGS_PER_BUCKET = 1 << 21
MIN_BUCKETS = 256
SENTINEL_OWNER = np.iinfo(np.int64).min


def bucket_count(n_postings: int) -> int:
    """Return a bucket count large enough for each bucket to fit in a task's memory."""
    return max(MIN_BUCKETS, n_postings // POSTINGS_PER_BUCKET)


def pack_postings(owners: np.ndarray, keys: np.ndarray, n_buckets: int) -> Batches:
    """Pack one chunk of distinct postings with unsigned 64-bit keys into ``PACKED_SCHEMA`` rows."""
    keys = (keys % (n_buckets << 32)).view(np.int64)
    sorted_keys = np.sort(keys)
    runs = run_offsets(sorted_keys)
    duplicate_keys = sorted_keys[runs[:-1][np.diff(runs) > 1]]
    is_shared = np.asarray(pc.is_in(keys, pa.array(duplicate_keys)))
    yield from _pack(
        -1 - owners[is_shared] % n_buckets, owners[is_shared], keys[is_shared]
    )

    owners = np.append(owners[~is_shared], np.full(len(duplicate_keys), SENTINEL_OWNER))
    keys = np.append(keys[~is_shared], duplicate_keys)
    yield from _pack(keys >> 32, owners, keys.astype("<u4"))


def shared_postings(packed: DataFrame) -> DataFrame:
    """Return the ``(owner, key)`` rows of shared keys, without deduplicating across chunks."""
    return packed.groupBy("bucket").applyInArrow(
        _unpack_shared, "owner bigint, key bigint"
    )


def _pack(buckets: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> Batches:
    # A stable sort keeps equal owners adjacent, which improves shuffle compression.
    order = pc.sort_indices(buckets).to_numpy()
    buckets = buckets[order]
    bounds = run_offsets(buckets)
    packed = to_binary(owners[order], bounds), to_binary(keys[order], bounds)
    if len(buckets):
        yield pa.record_batch(
            [buckets[bounds[:-1]], *packed], ["bucket", "owners", "keys"]
        )


def _unpack_shared(rows: pa.Table) -> pa.Table:
    bucket, (owners, _) = rows["bucket"][0].as_py(), from_binary(rows["owners"], "<i8")
    if bucket < 0:
        return pa.table({"owner": owners, "key": from_binary(rows["keys"], "<i8")[0]})
    low_bits, _ = from_binary(rows["keys"], "<u4")
    indexed_keys = np.sort(low_bits.astype(np.int64) << 31 | np.arange(len(low_bits)))
    low_bits = indexed_keys >> 31
    owners = owners[indexed_keys & 0x7FFFFFFF]
    runs = run_offsets(low_bits)
    is_shared = np.minimum.reduceat(owners, runs[:-1]) != np.maximum.reduceat(
        owners, runs[:-1]
    )
    mask = np.repeat(is_shared, np.diff(runs)) & (owners != SENTINEL_OWNER)
    return pa.table({"owner": owners[mask], "key": (bucket << 32) + low_bits[mask]})
