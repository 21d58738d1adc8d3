"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on a histogram of piece lengths, whose size is
bounded by the sequence capacity. Spark then ranks the pieces of each length and joins them to their planned slots.

Rows with a null id are dropped, null texts are treated as empty, and texts are never truncated. Other columns
may have any name, and empty input produces an empty result.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    offsets_of,
    row_indices,
    positions_in_row,
)
from maskline.llm.documents import Batches, map_batches, select_texts
from maskline.llm.token_ids import Encoder, Vocabulary
from maskline.sources.scratch import materialize_as_parquet

# Rank pieces of equal length in hash buckets of about this size, so a common length does not become a hot key.
_PIECES_PER_BUCKET = 128
_MAX_BUCKETS = 2**20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents and pack all their token ids into sequences of at most `capacity` tokens.

    Each document ends with the end token, so an empty text has one token. Documents are split only where they exceed
    `capacity`. Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, `sequence_id`
    (contiguous from 0), `offset` within that sequence, and `ids` as little-endian unsigned 32-bit integers.

    Duplicate rows are each packed. Pieces of equal length are assigned to slots in a deterministic order.
    """
    pieces = materialize_as_parquet(
        _split_documents(select_texts(docs), vocabulary, capacity), compression="zstd"
    )
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = F.broadcast(
        docs.sparkSession.createDataFrame(_build_slot_table(length_counts, capacity))
    )
    assigned = (
        _rank_pieces(pieces, length_counts)
        .join(slots, "length")
        .filter(F.expr("rank BETWEEN first_rank AND last_rank"))
    )
    id_type = vocabulary.id_type

    @F.arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(ids)
        return to_binary_array(
            data.view(id_type).astype("<u4"), offsets // np.dtype(id_type).itemsize
        )

    return assigned.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
        cast_to_uint32("ids").alias("ids"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, unpadded `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    doc_ids = F.col("parts.doc_id").alias("doc_ids")
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", "length", ids.alias("ids"), doc_ids, offsets)


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and their repeat counts, covering all of `length_counts`.

    Each pattern starts with the longest remaining piece and adds the pieces that minimize slack. Repeating a pattern
    as often as possible leaves some length with less than half its pieces, and fewer than fit in one sequence. There
    are therefore only a few patterns per length, regardless of the number of pieces.
    """
    length_counts = +Counter(length_counts)
    while length_counts:
        longest_piece = Counter([max(length_counts)])
        pattern = longest_piece + _find_best_fill(
            length_counts - longest_piece, capacity - max(length_counts)
        )
        repeats = min(
            length_counts[length] // copies for length, copies in pattern.items()
        )
        yield pattern, repeats
        length_counts -= Counter(
            {length: copies * repeats for length, copies in pattern.items()}
        )


def _find_best_fill(length_counts: Counter, free_space: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to `free_space`, conserving short pieces on ties.

    Solves subset sum with a bitset: bit s of `reachable` is set if the lengths tried so far can add up to s.
    """
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= free_space), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(length_counts[length], free_space // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> free_space:
            break
    fill = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            fill[length] += 1
            total -= length
    return fill


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping each length's rank ranges to sequences and offsets, with `copies` pieces per sequence."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * repeats - 1,
                    copies,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        next_sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _split_documents(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets)
            piece_offsets = offsets_of(-(-doc_tokens // capacity))
            doc_idx = row_indices(piece_offsets)
            starts = positions_in_row(piece_offsets) * capacity
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            pieces = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": np.diff(bounds),
            }
            yield pa.record_batch(
                {
                    **pieces,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(ids, bounds),
                }
            )

    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _rank_pieces(pieces: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Add each piece's zero-based `rank` among pieces of the same length."""
    lengths = range(max(length_counts, default=0) + 1)
    bucket_counts = [
        min(length_counts.get(length, 0) // _PIECES_PER_BUCKET + 1, _MAX_BUCKETS)
        for length in lengths
    ]
    num_buckets = F.from_json(F.lit(json.dumps(bucket_counts)), "array<bigint>")[
        F.col("length").cast("int")
    ]
    bucketed = pieces.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "start"), num_buckets)
    )
    bucket_sizes = bucketed.groupBy("length", "lane").agg(F.count("*").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("size")
    row_num = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "doc_id", "start", "doc_tokens", "ids"
        )
    )
    joined = bucketed.join(
        bucket_sizes.withColumn("earlier", bucket_offset).hint("shuffle_hash"),
        ["length", "lane"],
    )
    return joined.withColumn("rank", F.col("earlier") + row_num - 1)
