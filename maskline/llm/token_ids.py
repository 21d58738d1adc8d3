"""Tokenize text with a `tokenizers` file, caching the token ids of each distinct word per task."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from maskline.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_string_array,
    get_byte_buffers,
    offsets_of,
)

_MOST_REMEMBERED_BYTES = 24 * 1024 * 1024
_WORDS_PER_CALL = 512
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition to send to executors, with the end-of-document token id."""

    definition: str
    end_id: int
    id_type: str

    @staticmethod
    def from_file(path: str, end_id: int = 0) -> "Vocabulary":
        """Load a tokenizer JSON file on the driver. Token ids are stored in 16 bits if all of them fit."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return Vocabulary(definition, end_id, "<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens, followed by the end-of-document id.

    Byte-level BPE never merges across the start of whitespace, so for those tokenizers texts are split there and
    only uncached words are encoded. Other tokenizers encode whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(vocabulary.definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text."""
        ids, offsets = (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._encode_by_word(texts)
        )
        terminated_ids = np.insert(
            ids.astype(self._vocabulary.id_type), offsets[1:], self._vocabulary.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), offsets_of(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(texts)
        bounds = _word_end_mask(data)
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(bounds, offsets)
        ].astype(np.int64)

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Concatenate words where their boundaries are preserved, encode them, and split the ids by byte offset."""
        data, offsets = get_byte_buffers(words)
        is_chunk_boundary = ~_word_end_mask(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(to_string_array(data, offsets[is_chunk_boundary]))
        return to_list_array(
            ids, np.searchsorted(offsets_of(self._token_bytes[ids]), offsets)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces and line feeds that follow definite non-whitespace."""
    separator_indices = np.flatnonzero((data[1:] == 32) | (data[1:] == 10)) + 1
    last = data[separator_indices - 1]
    penultimate = data[separator_indices - 2]
    mask = np.zeros(len(data) + 1, bool)
    mask[separator_indices] = (last > 32) & (
        (last < 128) | ~np.isin(penultimate, _UNICODE_SPACE_PENULTIMATE_BYTES)
    )
    return mask


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all(token["content"].split() == [token["content"]] for token in added)
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
