"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its byte n-grams, the word itself and its lexicon membership. Learned transition
scores model how likely a text is to switch language, so ambiguous words are resolved from context while foreign
phrases are still recognized. Labels are per document, so training concatenates word spans into mixed-language text.

Rows with a null id are dropped, null text is treated as empty, and texts are never truncated. Other columns may have
any name, and empty input produces an empty result.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    to_list_array,
    get_byte_buffers,
    lookup_sorted,
    mix64,
    offsets_of,
    row_indices,
    positions_in_row,
    row_sums,
    run_start_mask,
    spans,
)
from maskline.llm.chains import forward_backward
from maskline.llm.documents import Batches, sample_texts, map_batches, select_texts
from maskline.llm.words import Words, hash_strings, split_on_non_alphanumeric

UNDETERMINED = "und"

_ROW_BITS = 17
_AFFIX_BYTE_LENGTHS = (3, 4, 5)
_NGRAM_BYTE_LENGTHS = (2, 3)
_LEXICON_WORDS = 2_000
# Each text is split into evenly sized chains of at most this many words, which are processed in lockstep.
_CHAIN_WORDS = 256
_STEPS = 150
_RUNS_PER_STEP = 100
_MEAN_RUN_WORDS = 20
_TRAINING_CHAIN_WORDS = 32
_RATE = 0.1


@dataclass(frozen=True)
class LanguageTagger:
    """CRF weights per hashed feature and language, transition scores, and a membership hash per lexicon word."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    listed_words: np.ndarray
    listed_in: np.ndarray


class _Features(NamedTuple):
    """Row indices into the weight matrix: a fixed number per word in `whole`, and per-byte n-grams in `grams`."""

    whole: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        ngram_scores = np.add.reduceat(
            sum(weights.take(rows, axis=0) for rows in self.grams),
            self.gram_offsets[:-1],
        )
        return ngram_scores + sum(weights.take(rows, axis=0) for rows in self.whole)


def train_language_id(
    docs: DataFrame, max_documents: int = 4_000, max_bytes: int = 6_000_000
) -> LanguageTagger:
    """Train a tagger on a sample of the documents with a non-null `lang`, roughly balanced across languages.

    The sample is capped at `max_documents` whole texts and `max_bytes` bytes. Texts with no letters are ignored,
    and more than 256 languages raises an error.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = (
        sample_texts(select_texts(docs), max_documents, max_bytes, labels)
        .toArrow()
        .sort_by("draw")
    )
    words = _words(sample["text"].combine_chunks())
    has_words = np.diff(words.offsets) > 0
    languages, labels = np.unique(
        sample["label"].to_numpy()[has_words], return_inverse=True
    )
    return _fit(
        words._replace(offsets=np.unique(words.offsets)), labels, languages.tolist()
    )


def identify_languages(docs: DataFrame, model: LanguageTagger) -> DataFrame:
    """Return each row's `doc_id`, most likely language (`lang_pred`) and that language's share of the words (`score`).

    `spans` lists the runs of same-language words as `first_word`, `n_words` and `lang`. A word is an alphanumeric
    sequence with at least one letter. A text with no words, or a model trained on no data, yields "und" with score 0
    and no spans. Ties are broken alphabetically, and duplicate rows are labelled individually.
    """
    language_names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            marginals, offsets = _compute_marginals(_words(batch["text"]), model)
            word_counts = np.diff(offsets)
            language_shares = (
                row_sums(marginals, offsets) / word_counts.clip(min=1)[:, None]
            )
            labels = marginals.argmax(axis=1)
            starts = np.flatnonzero(run_start_mask(labels, offsets))
            runs = [
                positions_in_row(offsets)[starts],
                np.diff(starts, append=len(labels)),
                language_names.take(labels[starts]),
            ]
            runs = pa.StructArray.from_arrays(runs, ["first_word", "n_words", "lang"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": language_names.take(
                        np.where(
                            word_counts > 0,
                            language_shares.argmax(axis=1),
                            len(model.languages),
                        )
                    ),
                    "score": language_shares.max(axis=1).clip(0, 1),
                    "spans": to_list_array(runs, np.searchsorted(starts, offsets)),
                }
            )

    runs_type = "array<struct<first_word: bigint, n_words: bigint, lang: string>>"
    return map_batches(
        select_texts(docs),
        predict_batches,
        f"doc_id bigint, lang_pred string, score double, spans {runs_type}",
    )


def _words(texts: pa.Array) -> Words:
    words = split_on_non_alphanumeric(texts)
    words = words._replace(spellings=pc.utf8_lower(words.spellings))
    return words.only(pc.match_substring_regex(words.spellings, r"\p{L}"))


def _compute_marginals(
    words: Words, model: LanguageTagger
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-word marginal probability of each language, and the word offsets of each text."""
    if not model.languages or not len(words.codes):
        return np.zeros((0, 1)), np.zeros_like(words.offsets)
    potentials = _compute_potentials(
        _extract_features(words.spellings, model).scores(model.weights)
    )
    chain_offsets = _chain_offsets(words.offsets, _CHAIN_WORDS)
    return (
        forward_backward(
            potentials.take(words.codes, axis=0),
            np.exp(model.transitions),
            chain_offsets,
        )[0],
        words.offsets,
    )


def _compute_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp((scores - scores.max(axis=1, keepdims=True)).clip(min=-30))


def _chain_offsets(offsets: np.ndarray, max_length: int) -> np.ndarray:
    sizes = np.diff(offsets)
    chain_counts = -(-sizes // max_length)
    text_idx = row_indices(offsets_of(chain_counts))
    chain_idx = positions_in_row(offsets_of(chain_counts))
    return np.append(
        offsets[text_idx] + chain_idx * sizes[text_idx] // chain_counts[text_idx],
        offsets[-1],
    )


def _extract_features(spellings: pa.Array, model: LanguageTagger) -> _Features:
    data, offsets = get_byte_buffers(
        pc.binary_join_element_wise(" ", spellings, "  ", "")
    )
    # Sliding window: view the eight bytes starting at each position as one uint64.
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    starts, sizes = offsets[:-1], np.diff(offsets) - 3

    def take_prefix(num_bytes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        return values & (
            np.uint64(1) << np.uint64(8) * np.asarray(num_bytes, np.uint64)
        ) - np.uint64(1)

    hashes = hash_strings(spellings)
    word_keys = [hashes, lookup_sorted(model.listed_words, model.listed_in, hashes, 0)]
    for num_bytes in (
        np.minimum(sizes, max_length) for max_length in _AFFIX_BYTE_LENGTHS
    ):
        word_keys += [
            take_prefix(num_bytes, windows[starts + 1]),
            take_prefix(num_bytes, windows[starts + 1 + sizes - num_bytes]),
        ]
    ngram_windows = windows[spans(starts, sizes + 1)]
    keys = [
        *word_keys,
        *(take_prefix(num_bytes, ngram_windows) for num_bytes in _NGRAM_BYTE_LENGTHS),
    ]
    multipliers = mix64(np.arange(len(keys))) | np.uint64(1)
    rows = [
        ((key + multiplier) * multiplier >> np.uint64(64 - _ROW_BITS)).view(np.int64)
        for key, multiplier in zip(keys, multipliers)
    ]
    return _Features(
        np.array(rows[: len(word_keys)]),
        np.array(rows[len(word_keys) :]),
        offsets_of(sizes + 1),
    )


def _build_lexicons(
    words: Words, labels: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each language's most frequent repeated words, and each word's lexicon membership hash."""
    hashes, hash_indices = np.unique(hash_strings(words.spellings), return_inverse=True)
    word_labels = labels[row_indices(words.offsets)]
    membership = np.zeros(len(hashes), np.uint64)
    for language, language_hash in enumerate(mix64(np.arange(num_languages))):
        counts = np.bincount(
            hash_indices[words.codes[word_labels == language]], minlength=len(hashes)
        )
        top_words = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        membership[top_words[counts[top_words] > 1]] ^= language_hash
    return hashes[membership != 0], membership[membership != 0]


def _fit(words: Words, labels: np.ndarray, languages: list[str]) -> LanguageTagger:
    """Maximize the conditional likelihood with AdaGrad, sampling new mixed-language chains at each step."""
    weights = np.zeros((2**_ROW_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    model = LanguageTagger(
        languages, weights, transitions, *_build_lexicons(words, labels, len(languages))
    )
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    rng = np.random.default_rng(0)
    sizes = np.diff(words.offsets)
    for _ in range(_STEPS if len(languages) > 1 else 0):
        text_indices = rng.integers(len(sizes), size=_RUNS_PER_STEP)
        lengths = np.minimum(
            rng.geometric(1 / _MEAN_RUN_WORDS, len(text_indices)), sizes[text_indices]
        )
        starts = words.offsets[text_indices] + rng.integers(
            sizes[text_indices] - lengths + 1
        )
        features = _extract_features(
            words.spellings.take(words.codes[spans(starts, lengths)]), model
        )
        targets = np.eye(len(languages), dtype=np.float32)[
            np.repeat(labels[text_indices], lengths)
        ]
        chain_offsets = _chain_offsets(
            np.array([0, len(targets)]), _TRAINING_CHAIN_WORDS
        )
        marginals, expected_transitions = forward_backward(
            _compute_potentials(features.scores(weights)),
            np.exp(transitions),
            chain_offsets,
        )

        successors = np.flatnonzero(positions_in_row(chain_offsets) > 0)
        gradient = (
            targets[successors - 1].T @ targets[successors] - expected_transitions
        )
        transition_grad_sq += gradient**2
        transitions += 5 * _RATE * gradient / np.sqrt(transition_grad_sq)

        rows, inverse_indices = np.unique(
            np.append(features.whole, features.grams), return_inverse=True
        )
        word_indices = np.append(
            np.tile(np.arange(len(targets)), len(features.whole)),
            np.tile(row_indices(features.gram_offsets), len(features.grams)),
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse_indices, errors[word_indices])
                for errors in (targets - marginals).T
            ]
        )
        weight_grad_sq[rows] += gradient**2
        weights[rows] += _RATE * gradient / np.sqrt(weight_grad_sq[rows])
    return model
