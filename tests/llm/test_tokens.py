"""Test token ids against the reference tokenizer, and the token store with exact round trips."""

import os
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from maskline.llm import queries, token_ids
from maskline.llm.token_ids import Encoder, Vocabulary
from maskline.llm.token_store import read_token_store, write_token_store
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents,
    generate_text,
    drop_null_ids,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　a7.'éà漢😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_store(rows: list[tuple], tokenize) -> list[tuple]:
    tokenized = [(doc_id, tokenize(text)) for doc_id, text in sorted(rows)]
    offsets = accumulate((len(ids) for _, ids in tokenized), initial=0)
    return [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(tokenized, offsets)
    ]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encode_to_lists(encoder, texts) == [ids_of(text) for text in texts]


def test_encoding_is_correct_after_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(token_ids, "_MOST_REMEMBERED_BYTES", 2_000)
    for text in (generate_text(seed, 100) for seed in range(10)):
        assert encode_to_lists(encoder, [text]) == [ids_of(text)]


def test_supports_other_tokenizer_type_and_ids_over_16_bits():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  Words\n", ""]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert (
        encode_to_lists(Encoder(Vocabulary.from_file(path, end_id=70_000)), texts)
        == expected
    )


def test_store_round_trip_preserves_ids_and_order(
    spark, as_on_a_cluster, vocabulary, ids_of, tmp_path
):
    rows = [
        *((doc_id * 7, generate_text(doc_id, 30)) for doc_id in range(600)),
        (14, "another text"),
        *EDGE_CASE_ROWS,
    ]
    write_token_store(documents(spark, rows), str(tmp_path), vocabulary)
    expected = expected_store(drop_null_ids(rows), ids_of)
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == expected
    assert collect_sorted_rows(
        read_token_store(spark, str(tmp_path), [14, 15, 700])
    ) == [r for r in expected if r[0] in (14, 700)]

    blocks = pq.read_table(tmp_path / "blocks").to_pylist()
    assert len({block["shard"] for block in blocks}) > 1
    (block,) = (block for block in blocks if 700 in block["doc_ids"])
    start, end = block["byte_offsets"][block["doc_ids"].index(700) :][:2]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    decompressed = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
        block["frames"][start:end]
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == ids_of(generate_text(100, 30))
    assert end - start < len(zstandard.compress(decompressed))


@pytest.mark.parametrize(
    "rows", [[], [(1, "too little to train on")]], ids=["empty", "tiny"]
)
def test_store_allows_untrained_dictionary_but_rejects_mismatch(
    spark, vocabulary, ids_of, tmp_path, rows
):
    write_token_store(documents(spark, rows), str(tmp_path), vocabulary)
    assert collect_sorted_rows(
        read_token_store(spark, str(tmp_path))
    ) == expected_store(rows, ids_of)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(tmp_path), vocabulary)
    # Corrupt the dictionary and delete its CRC file to bypass the file system's own checksum.
    (tmp_path / "dictionary.zstd").write_bytes(b"something else")
    (tmp_path / ".dictionary.zstd.crc").unlink()
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


def test_query_matches_tokenizer_output(spark, ids_of, small_dir):
    expected = expected_store(
        list(read_column_by_id(small_dir, "documents", "text").items()), ids_of
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, small_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
