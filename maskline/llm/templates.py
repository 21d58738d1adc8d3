"""Normalize texts into templates: lowercase words, with a typed slot for each number, name and unit.

"Mia Park pays $4.50 for 3 kg" and "Bob pays 12 euros for two pounds" are both "NAME pays NUMBER UNIT for NUMBER UNIT".
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maskline.llm.arrays import mix64, filter_offsets, run_start_mask
from maskline.llm.bloom import BloomFilter
from maskline.llm.words import (
    hash_strings,
    split_on_non_alphanumeric,
    split_into_sentences,
)

# NAME_OR_WORD is an ambiguous token such as "Mark" or "How": capitalized in the text, lowercase in some benchmark item.
WORD, NUMBER, NAME, UNIT, NAME_OR_WORD = range(5)

# English number words, and singular units of length, weight, volume, time, currency and proportion.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_WORDS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet ft yard mile mph kph mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter liter
    millilitre litre cup pint quart gallon second sec minute min hour hr day week month year cent dollar euro yen
    percent degree""".split()

# Rewrite currency and percent symbols as unit words after the number, and split numbers from attached units.
_NORMALIZATION_RULES = (
    (r"[$€£¥] ?(\d+(?:[.,]\d+)*)", r" \1 dollar "),
    (r"(\d) ?[$€£¥]", r"\1 dollar "),
    (r"(\d) ?%", r"\1 percent "),
    (r"(\d)([A-Za-z])", r"\1 \2"),
)
# "1,250.75" and "Mary Ann Evans" are one slot each. Longer runs are treated as lists or headlines.
_MAX_WORDS_PER_SLOT = 3
# A period after one of these titles, or after an initial, is part of a name and does not end the sentence.
_TITLES = "mr mrs ms mx dr prof st".split()


class Templates(NamedTuple):
    """Each token's kind and the hash of its value. The tokens of text t start at `offsets[t]`."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class TemplateVariants(NamedTuple):
    """Templates of the same texts under two name detection rules.

    `by_benchmark`: a name is capitalized in the text or the benchmark, and never lowercase in the benchmark. A
    benchmark word is therefore classified the same way regardless of its position or case.
    `by_capitals`: a name is capitalized in the text, so "Mark" is a name even if other items contain "mark".
    """

    by_benchmark: Templates
    by_capitals: Templates


def spelling_keys(texts: pa.Array) -> np.ndarray:
    """Return a hash of each distinct word that also encodes whether it is capitalized."""
    spellings = split_on_non_alphanumeric(_normalize_texts(texts)).spellings
    hashes = hash_strings(pc.utf8_lower(spellings))
    return np.where(_is_capitalized(spellings), mix64(hashes), hashes)


def to_templates(texts: pa.Array, benchmark_filter: BloomFilter) -> TemplateVariants:
    """Build both template variants for each text. `benchmark_filter` contains the benchmark's `spelling_keys`."""
    (spellings, codes, offsets), sentence_starts = split_into_sentences(
        _normalize_texts(texts)
    )
    lowercase = pc.utf8_lower(spellings)
    hashes = hash_strings(lowercase)
    is_capitalized = _is_capitalized(spellings)
    seen_lowercase = benchmark_filter.may_hold(hashes)
    is_name = (
        is_capitalized | benchmark_filter.may_hold(mix64(hashes))
    ) & ~seen_lowercase
    is_number = _to_numpy_mask(
        pc.or_(
            pc.utf8_is_numeric(lowercase), pc.is_in(lowercase, pa.array(NUMBER_WORDS))
        )
    )
    by_benchmark = np.select([is_number, is_name], [NUMBER, NAME], WORD)
    by_capitals = np.select(
        [is_number, ~is_capitalized, seen_lowercase], [NUMBER, WORD, NAME_OR_WORD], NAME
    )
    kinds = np.array([by_benchmark, by_capitals], np.int8).take(codes, axis=1)
    values = hashes[codes]

    unit_form_ids = pc.index_in(
        lowercase,
        pa.array([unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]),
    )
    after_number = np.setdiff1d(np.flatnonzero(is_number[codes]) + 1, offsets)
    unit_ids = unit_form_ids.fill_null(-1).to_numpy()[codes[after_number]] // 2
    kinds[:, after_number[unit_ids >= 0]], values[after_number[unit_ids >= 0]] = (
        UNIT,
        mix64(unit_ids[unit_ids >= 0]),
    )

    # In `by_capitals`, every sentence starts with a name, which must not merge with one ending the previous sentence.
    is_abbreviation = pc.or_(
        pc.equal(pc.utf8_length(lowercase), 1), pc.is_in(lowercase, pa.array(_TITLES))
    )
    is_continuation = (_to_numpy_mask(is_abbreviation) | is_number)[
        codes[sentence_starts - 1]
    ]
    breaks = np.append(offsets, sentence_starts[~is_continuation])
    return TemplateVariants(
        _merge_runs(kinds[0], values, offsets, offsets),
        _merge_runs(kinds[1], values, offsets, breaks),
    )


def _merge_runs(
    kinds: np.ndarray, values: np.ndarray, offsets: np.ndarray, breaks: np.ndarray
) -> Templates:
    """Collapse each short run of numbers or names to its last token, the part of a name most often repeated."""
    run_starts = np.flatnonzero(
        run_start_mask(np.where(kinds == NAME_OR_WORD, NAME, kinds), breaks)
    )
    run_lengths = np.diff(run_starts, append=len(kinds))
    keep_mask = np.repeat(
        (kinds[run_starts] == WORD) | (run_lengths > _MAX_WORDS_PER_SLOT), run_lengths
    )
    keep_mask[run_starts + run_lengths - 1] = True
    return Templates(
        kinds[keep_mask], values[keep_mask], filter_offsets(keep_mask, offsets)
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _is_capitalized(spellings: pa.Array) -> np.ndarray:
    return _to_numpy_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(spellings, 0, 1)))


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
