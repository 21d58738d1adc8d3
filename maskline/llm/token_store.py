"""On-disk storage for token ids, compressed per document to allow random access.

A store is a directory with three parts:

- `dictionary.zstd`: a shared zstandard dictionary trained on serialized id arrays, to help short documents compress.
- `blocks/`: Parquet files sorted by ascending `doc_id`. A row holds about 64 KB of `frames`, one zstandard frame
  of little-endian ids per document, with their index (`doc_ids`, `byte_offsets`, `token_offsets`) and the
  dictionary hash. Token offsets are relative to the start of the row's `shard`.
- `manifest.json`, written last: the id type, end-of-document id, dictionary hash and token offset of each shard.

Rows with a null id are dropped, null text is treated as empty, and texts are never truncated. Other columns may
have any name, and empty input produces an empty result.
"""

import hashlib
import json
from collections.abc import Collection
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskline.llm.arrays import to_binary_array, offsets_of, run_start_mask
from maskline.llm.documents import Batches, sample_texts, map_batches, select_texts
from maskline.llm.token_ids import Encoder, Vocabulary
from maskline.sources.files import SharedPath

_BLOCK_BYTES = 64 * 1024
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_BLOCK_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, byte_offsets array<bigint>, "
    "token_offsets array<bigint>, dictionary_sha256 string, frames binary"
)


def write_token_store(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    dictionary_bytes: int = 112 * 1024,
    sample_documents: int = 2_000,
    sample_bytes: int = 4_000_000,
) -> None:
    """Tokenize each document, append the end-of-document id, and write a new store at `location`.

    The dictionary is trained on at most `sample_documents` texts totalling at most `sample_bytes`, and is empty if
    there are too few samples. An empty text is stored as just the end-of-document id. Rows with duplicate ids are
    all stored, ordered by text. Fails if a store already exists at `location`.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    dictionary = _train_dictionary(
        sample_texts(texts, sample_documents, sample_bytes),
        vocabulary,
        dictionary_bytes,
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    SharedPath(spark, f"{location}/dictionary.zstd").create_bytes(dictionary)

    def encode_and_compress(batches: Batches) -> Batches:
        encoder, token_offset = Encoder(vocabulary), 0
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            frames = [
                compressor.compress(ids[start:end]) for start, end in pairwise(offsets)
            ]
            yield _build_blocks(batch, frames, offsets + token_offset, digest)
            token_offset += offsets[-1]

    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = map_batches(
        shards.withColumn("shard", F.spark_partition_id()),
        encode_and_compress,
        _BLOCK_SCHEMA,
    )
    write_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary#frames": "false",
    }
    blocks.write.options(**write_options).parquet(
        f"{location}/blocks", compression="none"
    )

    shard_ends = (
        _read_blocks(spark, location)
        .groupBy("shard")
        .agg(F.max(F.element_at("token_offsets", -1)))
    )
    shard_sizes = dict(shard_ends.collect())
    starts = list(
        accumulate(
            (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
            initial=0,
        )
    )
    manifest = {
        "id_type": vocabulary.id_type,
        "end_id": vocabulary.end_id,
        "dictionary_sha256": digest,
    }
    SharedPath(spark, f"{location}/manifest.json").create_text(
        json.dumps({**manifest, "shard_starts": starts})
    )


def read_token_store(
    spark: SparkSession, location: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each stored document.

    `ids` is a binary column of little-endian unsigned 32-bit integers. If `doc_ids` is given, the index is used to
    locate and decompress only those documents. Raises ValueError if the dictionary does not match its hash.
    """
    manifest = json.loads(SharedPath(spark, f"{location}/manifest.json").read_text())
    dictionary = SharedPath(spark, f"{location}/dictionary.zstd").read_bytes()
    digest = hashlib.sha256(dictionary).hexdigest()
    id_type = manifest["id_type"]
    if digest != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {location} is not the one that the store was written with."
        )
    blocks = _read_blocks(spark, location)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        min_id = min(requested_ids, default=0)
        max_id = max(requested_ids, default=0)
        blocks = blocks.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
        blocks = blocks.filter(
            F.exists("doc_ids", lambda doc_id: doc_id.isin(requested_ids))
        )

    def decompress_blocks(batches: Batches) -> Batches:
        decompress = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for block in (block for batch in batches for block in batch.to_pylist()):
            if block["dictionary_sha256"] != digest:
                raise ValueError(
                    f"A block in {location} was written with another dictionary."
                )
            stored_ids, offsets = np.array(block["doc_ids"]), block["byte_offsets"]
            indices = (
                np.arange(len(stored_ids))
                if requested_ids is None
                else np.flatnonzero(np.isin(stored_ids, requested_ids))
            )
            arrays = [
                np.frombuffer(
                    decompress(block["frames"][offsets[i] : offsets[i + 1]]), id_type
                )
                for i in indices
            ]
            sizes = np.array([len(array) for array in arrays])
            starts = (
                np.array(block["token_offsets"])[indices]
                + manifest["shard_starts"][block["shard"]]
            )
            ids = to_binary_array(
                np.concatenate(arrays, dtype="<u4"), offsets_of(sizes)
            )
            yield pa.record_batch(
                {
                    "doc_id": stored_ids[indices],
                    "start": starts,
                    "n_tokens": sizes,
                    "ids": ids,
                }
            )

    return map_batches(
        blocks,
        decompress_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_blocks(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{location}/blocks")


def _train_dictionary(
    sample: DataFrame, vocabulary: Vocabulary, dictionary_bytes: int
) -> bytes:
    def encode_batches(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "ids": to_binary_array(*encoder.encode(batch["text"])),
                }
            )

    coalesced = sample.coalesce(sample.sparkSession.sparkContext.defaultParallelism)
    arrays = (
        map_batches(coalesced, encode_batches, "draw int, ids binary")
        .toArrow()
        .sort_by("draw")["ids"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, arrays, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_blocks(
    batch: pa.RecordBatch, frames: list[bytes], token_offsets: np.ndarray, digest: str
) -> pa.RecordBatch:
    """Group the frames of consecutive documents into indexed blocks."""
    doc_ids = batch["doc_id"].to_numpy()
    byte_offsets = offsets_of([len(frame) for frame in frames])
    bounds = np.append(
        np.flatnonzero(run_start_mask(byte_offsets[:-1] // _BLOCK_BYTES)), len(frames)
    )
    block_ranges = list(pairwise(bounds))
    return pa.record_batch(
        {
            "shard": batch["shard"].take(bounds[:-1]),
            "first_doc_id": doc_ids[bounds[:-1]],
            "last_doc_id": doc_ids[bounds[1:] - 1],
            "doc_ids": [doc_ids[start:end] for start, end in block_ranges],
            "byte_offsets": [
                byte_offsets[start : end + 1] - byte_offsets[start]
                for start, end in block_ranges
            ],
            "token_offsets": [
                token_offsets[start : end + 1] for start, end in block_ranges
            ],
            "dictionary_sha256": [digest] * len(block_ranges),
            "frames": [b"".join(frames[start:end]) for start, end in block_ranges],
        }
    )
