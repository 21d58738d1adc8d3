"""Classify toxicity by comparing how well a passage compresses with a toxic and a non-toxic dictionary.

Two steps stop noise from masking the few words that make a passage toxic. Each word is encoded as eight-byte hashes
of its stems and its full spelling before compression, which prevents spurious substring matches. Each dictionary is
also trained on its own class's text without words equally common in both classes, which would otherwise fill it.

Rows with a null id are dropped, null text is treated as empty, and texts are never truncated. Other columns may
have any name, and empty input produces an empty result.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    mix64,
    offsets_of,
    row_indices,
    run_start_mask,
    spans,
    window_hashes,
)
from maskline.llm.documents import (
    Batches,
    sample_texts,
    count_labels,
    map_batches,
    select_texts,
)
from maskline.llm.logistic import fit_logistic, predict_log_odds, probability
from maskline.llm.words import hash_strings, split_on_non_alphanumeric

# Short stems match variants of an insult; longer stems distinguish them from harmless words with the same prefix.
_STEM_LENGTHS = (4, 5, 6)
_WINDOW_WORDS = 16
_WINDOWS_PER_PASSAGE = 16
# Zero padding makes each window compressible; zstandard would otherwise store it raw and hide small savings.
_PADDING_WORDS = 2
_DICTIONARY_BYTES = 128 * 1024
# Frequency ratio and G-test statistic thresholds for a word to count as typical of a class.
_TYPICAL_RATIO, _TYPICAL_EVIDENCE = 4, 15
_NUM_FOLDS = 4
_THRESHOLDS = (0, 2, 4, 6, 8, 12, 16)


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, the per-window savings threshold in bytes, and the calibration weights."""

    dictionaries: tuple[bytes, bytes]
    threshold: int
    weights: np.ndarray


class _CodedTexts(NamedTuple):
    """`symbols[words[i]]` holds word i's stem hashes, then its full-word hash. Text t starts at `offsets[t]`."""

    symbols: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    def take(self, selection: np.ndarray) -> "_CodedTexts":
        sizes = np.diff(self.offsets)[selection]
        return _CodedTexts(
            self.symbols,
            self.words[spans(self.offsets[:-1][selection], sizes)],
            offsets_of(sizes),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 10_000_000,
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The sample is limited to `max_documents` whole texts and `max_bytes` bytes. The threshold and calibration are
    fitted on out-of-fold compression savings. Null labels are ignored, and duplicate passages count once. Unless both
    classes have examples, every text scores the smoothed fraction of toxic labels, which is 1/3 when there are no
    labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    counts = count_labels(valid_labels)
    sample = (
        sample_texts(select_texts(docs), max_documents, max_bytes, valid_labels)
        .toArrow()
        .sort_by("draw")
    )
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 3)
    return _fit(
        _encode_texts(sample["text"].combine_chunks()),
        sample["label"].to_numpy(),
        prior,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score`, and `predicted` (1 if `score` >= 0.5) for each row.

    Each window of text is compressed with both dictionaries. The score is based on the toxic dictionary's savings in
    the most toxic 256-word passage, so a long text cannot dilute it. A text with no words scores the same as one with
    no savings. Duplicate rows are preserved and get the same score.
    """

    def score_batches(batches: Batches) -> Batches:
        compressors = [
            _make_compressor(dictionary) for dictionary in model.dictionaries
        ]
        for batch in batches:
            features = _compute_savings_feature(
                *_compute_compression_savings(
                    _encode_texts(batch["text"]), compressors
                ),
                model.threshold,
            )
            scores = probability(predict_log_odds(features, model.weights))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored = map_batches(
        select_texts(docs), score_batches, "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fit(texts: _CodedTexts, labels: np.ndarray, prior: float) -> ToxicityModel:
    folds = np.arange(len(labels)) % _NUM_FOLDS
    feature_sets = np.zeros((len(_THRESHOLDS), len(labels), 1))
    deduped = _deduplicate_words(texts)
    for fold in range(_NUM_FOLDS):
        compressors = map(
            _make_compressor,
            _train_dictionaries(deduped.take(folds != fold), labels[folds != fold]),
        )
        savings = _compute_compression_savings(texts.take(folds == fold), compressors)
        feature_sets[:, folds == fold] = [
            _compute_savings_feature(*savings, threshold) for threshold in _THRESHOLDS
        ]
    fits = [
        fit_logistic(features, labels, prior, penalty=0.1) for features in feature_sets
    ]
    best_index = int(np.argmin([loss for _, loss in fits]))
    return ToxicityModel(
        _train_dictionaries(deduped, labels),
        _THRESHOLDS[best_index],
        fits[best_index][0],
    )


def _encode_texts(texts: pa.Array) -> _CodedTexts:
    words = split_on_non_alphanumeric(texts)
    lowercased = pc.utf8_lower(words.spellings)
    stems = (
        pc.utf8_slice_codeunits(lowercased, 0, length).dictionary_encode()
        for length in _STEM_LENGTHS
    )
    hashes = [
        mix64(hash_strings(stem.dictionary), seed)[stem.indices.to_numpy()]
        for seed, stem in enumerate(stems)
    ]
    return _CodedTexts(
        np.column_stack([*hashes, hash_strings(lowercased)]), words.codes, words.offsets
    )


def _deduplicate_words(texts: _CodedTexts) -> _CodedTexts:
    """Return each text's distinct words, ignoring occurrences whose surrounding trigram appeared earlier."""
    trigrams = window_hashes(np.pad(texts.symbols[texts.words, -1], 1), 3)
    order = np.argsort(trigrams, kind="stable")
    first_indices = order[run_start_mask(trigrams[order])]
    text_word_keys = np.sort(
        row_indices(texts.offsets)[first_indices] << 32 | texts.words[first_indices]
    )
    text_word_keys = text_word_keys[run_start_mask(text_word_keys)]
    offsets = np.searchsorted(text_word_keys >> 32, np.arange(len(texts.offsets)))
    return _CodedTexts(texts.symbols, text_word_keys.astype(np.int32), offsets)


def _train_dictionaries(texts: _CodedTexts, labels: np.ndarray) -> tuple[bytes, bytes]:
    distinct, symbol_ids = np.unique(texts.symbols, return_inverse=True)
    by_class = [texts.take(labels == label) for label in (0, 1)]
    counts = np.array(
        [
            np.bincount(symbol_ids[subset.words].ravel(), minlength=len(distinct))
            for subset in by_class
        ]
    )
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = class_proportions * counts.sum(axis=0)
    g_statistic = 2 * (
        counts * np.log(counts.clip(min=1) / expected.clip(min=1e-9))
    ).sum(axis=0)
    rates = counts / class_proportions
    symbol_masks = (rates > _TYPICAL_RATIO * rates[::-1]) & (
        g_statistic >= _TYPICAL_EVIDENCE
    )
    return tuple(
        _train_dictionary(subset, mask[symbol_ids])
        for subset, mask in zip(by_class, symbol_masks)
    )


def _train_dictionary(texts: _CodedTexts, symbol_mask: np.ndarray) -> bytes:
    words_by_text = np.split(texts.words, texts.offsets[1:-1])
    samples = [
        sample
        for words in words_by_text
        if (sample := texts.symbols[words][symbol_mask[words]].tobytes())
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use them directly as a raw-content dictionary.
        return b"".join(samples)


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from the dictionary's raw content. Its entropy tables would add noise to the output sizes."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=18,
        hash_log=18,
        chain_log=17,
        search_log=3,
    )
    raw_dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=parameters
    )


def _compute_compression_savings(
    texts: _CodedTexts, compressors: Iterable[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes saved per window by the toxic dictionary, and the offset of each text's windows."""
    sizes = np.diff(texts.offsets)
    offsets = offsets_of(-(-sizes // _WINDOW_WORDS))
    windows = np.zeros(
        (offsets[-1], _WINDOW_WORDS + _PADDING_WORDS, texts.symbols.shape[1]), np.uint64
    )
    windows[np.divmod(spans(offsets[:-1] * _WINDOW_WORDS, sizes), _WINDOW_WORDS)] = (
        texts.symbols[texts.words]
    )
    payloads = (
        windows.reshape(-1).view(f"V{8 * windows.shape[1] * windows.shape[2]}").tolist()
    )
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(map(len, map(codec.compress, payloads)), int)
        for codec in compressors
    )
    return non_toxic_sizes - toxic_sizes, offsets


def _compute_savings_feature(
    savings: np.ndarray, offsets: np.ndarray, threshold: int
) -> np.ndarray:
    """Return a column with the square root of each text's largest per-passage sum of savings above the threshold."""
    text_indices = row_indices(offsets)
    prefix_sums = offsets_of((savings - threshold).clip(min=0))
    passage_ends = np.minimum(
        np.arange(len(savings)) + _WINDOWS_PER_PASSAGE, offsets[text_indices + 1]
    )
    max_savings = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_savings, text_indices, prefix_sums[passage_ends] - prefix_sums[:-1]
    )
    return np.sqrt(max_savings)[:, None]
