"""Split batches of text into dictionary-encoded words, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from maskline.llm.arrays import (
    to_string_array,
    get_byte_buffers,
    filter_offsets,
    run_start_mask,
)

_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """Dictionary-encoded words. Word i of the batch is `spellings[codes[i]]`, and text t starts at `offsets[t]`."""

    spellings: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def only(self, spelling_mask: pa.BooleanArray) -> "Words":
        """Filter to the words whose spelling is selected by `spelling_mask`."""
        word_mask = spelling_mask.to_numpy(zero_copy_only=False)[self.codes]
        return Words(
            self.spellings,
            self.codes[word_mask],
            filter_offsets(word_mask, self.offsets),
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )
    return words.only(pc.not_equal(words.spellings, ""))


def split_on_non_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into maximal runs of Unicode letters, combining marks and digits."""
    _, normalized, offsets = _replace_separators(texts)
    return split_on_whitespace(to_string_array(normalized, offsets))


def split_into_sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words from `split_on_non_alphanumeric` and the word offset of each candidate sentence boundary."""
    data, normalized, offsets = _replace_separators(texts)
    in_word = normalized != ord(" ")
    word_starts = np.flatnonzero(in_word & run_start_mask(in_word, offsets))
    ends = np.searchsorted(
        word_starts,
        np.flatnonzero(np.logical_or.reduce([data == byte for byte in b".!?:\n"])),
    )
    return split_on_whitespace(to_string_array(normalized, offsets)), ends[ends > 0]


def _replace_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes with non-ASCII separators replaced by spaces, with all separators replaced, and the offsets."""
    data, offsets = get_byte_buffers(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    return (
        data,
        np.frombuffer(data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACES), np.uint8),
        offsets,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
