"""Word shingles and their document frequencies, used to prune documents that cannot have a near duplicate.

A corpus has as many shingles as words, too many to shuffle as rows. Instead, documents are hash-partitioned into
shards, each shard sends one packed array of counts to each shingle bucket, and each bucket returns global counts
for repeated shingles only. Even a shingle that occurs in a billion documents costs just one entry per shard.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    lookup_sorted,
    filter_offsets,
    offsets_of,
    row_sums,
    run_start_mask,
    spans,
    window_hashes,
)
from maskline.llm.documents import MAX_BATCH_BYTES, Batches, map_batches
from maskline.llm.words import hash_strings, split_on_whitespace

_SHARD_BYTES = 16 * 1024 * 1024
_PACKED_COUNTS_SCHEMA = "shard int, bucket int, counts binary"
_PROFILE_SCHEMA = "doc_id bigint, size bigint, shared bigint, commonness double, digest binary, rarest array<bigint>, text string"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text of 1 to `width` words produces one shingle.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = offsets_of(np.maximum(word_counts, width))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[spans(padded_offsets[:-1], word_counts)] = hash_strings(words.spellings)[
        words.codes
    ]
    sizes = np.where(word_counts > 0, np.diff(padded_offsets) - width + 1, 0)
    shingles = window_hashes(hashes, width)[spans(padded_offsets[:-1], sizes)]
    offsets = offsets_of(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, offsets)
    return shingles[distinct_mask], filter_offsets(distinct_mask, offsets)


def profile_documents(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return one row per `doc_id` with its shingle set `size`. For duplicate ids, the text that sorts last is used.

    A document can only reach `min_percent` similarity if at least that percentage of its shingles occurs elsewhere.
    These candidates also get the `shared` shingle count, `commonness` (mean log document frequency), a `digest` of
    the set, the `text`, and `rarest`: a prefix of their shared shingles in ascending frequency order, long enough
    that the prefixes of any two similar documents must overlap (prefix filtering).

    Shingles are counted by a 32-bit key within each bucket. A hash collision only inflates counts, equally for all
    documents, so it can cause false positives but never false negatives.
    """
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    num_shards = max(
        (text_bytes or 0) // _SHARD_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_bits = (num_shards - 1).bit_length()
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    sharded = texts.withColumn("shard", shard).repartitionById(num_shards, "shard")
    counts = map_batches(
        sharded,
        partial(_count_shard, width=width, bucket_bits=bucket_bits),
        _PACKED_COUNTS_SCHEMA,
    )
    totals = map_batches(
        counts.repartitionById(2**bucket_bits, "bucket"),
        _sum_bucket_counts,
        _PACKED_COUNTS_SCHEMA,
    )
    cogrouped = sharded.groupBy("shard").cogroup(
        totals.repartitionById(num_shards, "shard").groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda docs, packed_counts: _profile_shard(
            docs, packed_counts, width, bucket_bits, min_percent
        ),
        _PROFILE_SCHEMA,
    )


def _to_bucket_keys(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Truncate each shingle hash to a bucket id followed by a 32-bit key."""
    return (shingles >> np.uint64(32 - bucket_bits)).view(np.int64)


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize one bucket's sorted keys (delta-encoded) and counts, byte-shuffled for better compression."""
    pairs = np.column_stack(
        [np.diff(keys, prepend=0), counts.clip(max=2**32 - 1)]
    ).astype("<u4")
    return pairs.view(np.uint8).T.tobytes()


def _unpack_counts(packed: bytes, bucket: int) -> np.ndarray:
    deltas, counts = (
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u4").T
    )
    return np.array([np.cumsum(deltas, dtype=np.int64) + (bucket << 32), counts])


def _to_counts_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    row_type = pa.struct(
        {"shard": pa.int32(), "bucket": pa.int32(), "counts": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _count_shard(batches: Batches, width: int, bucket_bits: int) -> Batches:
    key_chunks, shard = [], None
    for batch in batches:
        shard = batch["shard"][0].as_py()
        key_chunks.append(
            _to_bucket_keys(build_shingle_sets(batch["text"], width)[0], bucket_bits)
        )
    if key_chunks:
        keys = np.concatenate([key_chunks.pop() for _ in range(len(key_chunks))])
        keys.sort()
        buckets = enumerate(
            np.split(keys, np.searchsorted(keys, np.arange(1, 2**bucket_bits) << 32))
        )
        yield _to_counts_batch(
            [
                (shard, bucket, _pack_counts(*np.unique(chunk, return_counts=True)))
                for bucket, chunk in buckets
                if len(chunk)
            ]
        )


def _sum_bucket_counts(batches: Batches) -> Batches:
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    bucket = rows[0]["bucket"]
    offsets = offsets_of([len(row["counts"]) // 8 for row in rows])
    keys, counts = np.concatenate(
        [_unpack_counts(row.pop("counts"), 0) for row in rows], axis=1
    )
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    order = keys << 31 | np.arange(len(keys))
    order.sort()
    run_starts = np.flatnonzero(run_start_mask(order >> 31))
    order &= 2**31 - 1
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts),
        np.diff(run_starts, append=len(order)),
    )
    repeated_idx = np.flatnonzero(counts > 1)
    by_shard = zip(
        rows, np.split(repeated_idx, np.searchsorted(repeated_idx, offsets[1:-1]))
    )
    yield _to_counts_batch(
        [
            (row["shard"], bucket, _pack_counts(keys[idx], counts[idx]))
            for row, idx in by_shard
            if len(idx)
        ]
    )


def _profile_shard(
    texts: pa.Table,
    packed_counts: pa.Table,
    width: int,
    bucket_bits: int,
    min_percent: int,
) -> pa.Table:
    unpacked = [
        _unpack_counts(row["counts"], row["bucket"])
        for row in packed_counts.sort_by("bucket").to_pylist()
    ]
    repeated_keys, repeated_counts = np.concatenate(
        [np.zeros((2, 0), np.int64), *unpacked], axis=1
    )
    order = pc.sort_indices(
        texts, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    order = order[run_start_mask(texts["doc_id"].to_numpy()[order])]
    batch_ids = (
        np.cumsum(pc.binary_length(texts["text"]).to_numpy()[order]) // MAX_BATCH_BYTES
    )
    profiles = []
    for row_idx in np.split(order, np.flatnonzero(run_start_mask(batch_ids))[1:]):
        batch = texts.take(row_idx)
        shingles, offsets = build_shingle_sets(batch["text"].combine_chunks(), width)
        doc_freqs = lookup_sorted(
            repeated_keys, repeated_counts, _to_bucket_keys(shingles, bucket_bits), 1
        )
        stats = zip(
            batch["doc_id"].to_pylist(),
            np.diff(offsets).tolist(),
            row_sums(doc_freqs > 1, offsets).tolist(),
        )
        for i, (doc_id, size, num_shared) in enumerate(stats):
            profile = {"doc_id": doc_id, "size": size}
            if size and 100 * num_shared >= min_percent * size:
                doc_slice = slice(offsets[i], offsets[i + 1])
                by_frequency = shingles[doc_slice][
                    np.argsort(doc_freqs[doc_slice], kind="stable")
                ].view(np.int64)
                profile |= {
                    "shared": num_shared,
                    "commonness": np.log(doc_freqs[doc_slice]).mean(),
                    "digest": xxhash.xxh3_128_digest(shingles[doc_slice]),
                    "rarest": by_frequency[
                        size - num_shared : size * (100 - min_percent) // 100 + 1
                    ].copy(),
                    "text": batch["text"][i].as_py(),
                }
            profiles.append(profile)
    int_fields = dict.fromkeys(("doc_id", "size", "shared"), pa.int64())
    other_fields = {
        "commonness": pa.float64(),
        "digest": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "text": pa.string(),
    }
    return pa.Table.from_pylist(profiles, pa.schema(int_fields | other_fields))
