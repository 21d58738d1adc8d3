"""Document quality scoring with hierarchical empirical Bayes, combining text features with host and path priors.

A classifier scores each text independently. Its global prior is then replaced with one derived from the other
documents on the same path and host. The variance between paths and between hosts is estimated from the corpus, and
determines how many documents a site needs before it affects a score.

Rows with a null id are dropped, null texts are treated as empty, and texts are never truncated. Other columns
may have any name, and empty input produces an empty result.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    to_list_array,
    get_byte_buffers,
    row_indices,
    row_sums,
    run_start_mask,
)
from maskline.llm.documents import (
    Batches,
    sample_texts,
    count_labels,
    map_batches,
    select_texts,
)
from maskline.llm.logistic import fit_logistic, predict_log_odds
from maskline.llm.words import split_on_whitespace
from maskline.operators.skew import salted_lookup_join
from maskline.sources.scratch import materialize_as_parquet

# Byte classes whose frequencies are used as features. Class 0 holds the rest, including a-z and non-ASCII letters.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    ";:'\"()-",
    "|<>[]{}/\\=_~^`+@",
    "#$%&*",
)
_SHORT_WORD, _LONG_WORD = 3, 20
# Clamp priors away from 0 and 1 so that the site alone never determines a document's score.
_MIN_PRIOR = 0.01


class _VarianceComponents(NamedTuple):
    """The mean score and the variance between hosts, between paths within a host, and between documents in a path."""

    mean: float
    hosts: float
    paths: float
    documents: float


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without "www." and the first directory of its path, or nulls for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 50_000_000,
) -> np.ndarray:
    """Train the text classifier on documents labeled 0 or 1 in `labels` (`doc_id`, `quality`) and return its weights.

    Training uses a sample of at most `max_documents` untruncated texts and `max_bytes` bytes. Null labels are ignored.
    If either class is missing, every text gets the smoothed positive rate, which is 2/3 when there are no labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            features = _extract_features(batch["text"])
            vectors = to_list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], "features": vectors}
            )

    sampled = sample_texts(select_texts(docs), max_documents, max_bytes, valid_labels)
    examples = (
        map_batches(sampled, featurize, "draw int, label int, features array<double>")
        .toArrow()
        .sort_by("draw")
    )
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, _extract_features(pa.array([""])).shape[1])
    )
    label_counts = count_labels(valid_labels)
    prior = (label_counts.get(1, 0) + 2) / (sum(label_counts.values()) + 3)
    return fit_logistic(features, examples["label"].to_numpy(), prior, penalty=0.01)[0]


def score_quality(
    docs: DataFrame, weights: np.ndarray, host: Column, path: Column
) -> DataFrame:
    """Return each row's `doc_id`, `score` (probability of high quality) and `predicted` (1 if `score` >= 0.5).

    `document_score` is the unadjusted classifier score. Priors are leave-one-out: `host_prior` comes from the host's
    other paths, and `path_prior` updates it with the path's other documents. A null host gets the global prior, and
    a null path is treated as a separate path of its host. An empty text has all-zero features.
    Duplicate rows are each scored and contribute to each other's priors.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            log_odds = pa.array(
                predict_log_odds(_extract_features(batch["text"]), weights)
            )
            yield batch.drop_columns("text").append_column("evidence", log_odds)

    texts = select_texts(
        docs, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    scored = map_batches(
        texts, score_batches, "doc_id bigint, host string, path string, evidence double"
    )
    scored = materialize_as_parquet(
        scored.withColumn("document_score", _sigmoid(F.col("evidence")))
    )
    doc_score = F.col("document_score")
    by_path = scored.dropna(subset=["host"]).groupBy("host", "path")
    path_stats = materialize_as_parquet(
        by_path.agg(
            *(
                F.sum(doc_score**power).alias(name)
                for power, name in enumerate(["n", "s", "ss"])
            )
        )
    )
    components = _estimate_variance_components(path_stats)

    joined = salted_lookup_join(
        scored, _with_host_priors(path_stats, components), ["host", "path"], ["doc_id"]
    )
    joined = joined.withColumn(
        "host_prior", F.coalesce("host_prior", F.lit(components.mean))
    )
    other_count = F.col("n") - 1
    residual_sum = F.col("s") - doc_score - (F.col("n") - 1) * F.col("host_prior")
    shift = F.coalesce(
        components.paths
        * residual_sum
        / (other_count * components.paths + components.documents),
        F.lit(0.0),
    )
    joined = joined.withColumn("path_prior", F.col("host_prior") + shift)
    score = _sigmoid(
        F.col("evidence")
        + _log_odds(F.col("path_prior"))
        - _log_odds(F.lit(components.mean))
    )
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return joined.select(
        "doc_id",
        score.alias("score"),
        predicted,
        "document_score",
        "host_prior",
        "path_prior",
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return each text's byte class and word class ratios, their square roots, and word count features."""
    data, offsets = get_byte_buffers(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    byte_stats = np.bincount(
        row_indices(offsets) * num_classes + byte_to_class[data],
        minlength=len(texts) * num_classes,
    ).reshape(-1, num_classes)

    words = split_on_whitespace(texts)
    lengths = pc.utf8_length(words.spellings).to_numpy()[words.codes]
    doc_idx = row_indices(words.offsets)
    is_duplicate = ~run_start_mask(np.sort(doc_idx << 32 | words.codes))
    masks = [
        lengths <= _SHORT_WORD,
        lengths >= _LONG_WORD,
        ~run_start_mask(words.codes, words.offsets),
        is_duplicate,
    ]
    word_stats = np.column_stack([row_sums(mask, words.offsets) for mask in masks])
    word_counts = np.diff(words.offsets)

    ratios = np.hstack(
        [
            byte_stats / np.diff(offsets).clip(min=1)[:, None],
            word_stats / word_counts.clip(min=1)[:, None],
        ]
    )
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            *(word_counts / (word_counts + midpoint) for midpoint in (20, 200, 2000)),
        ]
    )


def _estimate_variance_components(path_stats: DataFrame) -> _VarianceComponents:
    """Estimate the variance components of a nested ANOVA by the method of moments."""
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "s", "ss")),
        F.count("*").alias("paths"),
        F.expr("sum(s * s / n) AS path_squares"),
        F.expr("sum(n * n) AS path_sizes"),
    )
    sum_terms = (
        "1",
        "paths",
        "n",
        "s",
        "ss",
        "path_squares",
        "s * s / n",
        "path_sizes / n",
        "path_sizes",
        "n * n",
    )
    totals = host_stats.agg(*(F.sum(F.expr(term)) for term in sum_terms)).first()
    (
        host_count,
        path_count,
        n,
        s,
        ss,
        path_squares,
        host_squares,
        sizes_in_hosts,
        path_sizes,
        host_sizes,
    ) = totals
    if not host_count:
        return _VarianceComponents(0.5, 0.0, 0.0, 1.0)

    path_var = host_var = 0.0
    # If every path (or every host) has a single document, estimate the document variance one level up.
    levels = (path_squares, path_count), (host_squares, host_count), (s * s / n, 1)
    doc_var = max(
        next(
            ((ss - squares) / (n - groups) for squares, groups in levels if n > groups),
            1.0,
        ),
        1e-9,
    )
    if path_count > host_count:
        path_var = max(
            path_squares - host_squares - (path_count - host_count) * doc_var, 0
        ) / (n - sizes_in_hosts)
    if host_count > 1:
        explained = (host_count - 1) * doc_var + (
            sizes_in_hosts - path_sizes / n
        ) * path_var
        host_var = max(host_squares - s * s / n - explained, 0) / (n - host_sizes / n)
    return _VarianceComponents(s / n, host_var, path_var, doc_var)


def _with_host_priors(
    path_stats: DataFrame, components: _VarianceComponents
) -> DataFrame:
    """Add `host_prior` to each path: the posterior mean of its host, given the host's other paths."""
    precision = F.col("n") / (F.col("n") * components.paths + components.documents)
    weighted_residual = precision * (F.col("s") / F.col("n") - components.mean)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision).alias("precision"), F.sum(weighted_residual).alias("pull")
    )
    shift = (
        components.hosts
        * (F.col("pull") - weighted_residual)
        / (1 + components.hosts * (F.col("precision") - precision))
    )
    return salted_lookup_join(path_stats, host_stats, ["host"], ["path"]).withColumn(
        "host_prior", components.mean + shift
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _log_odds(prior: Column) -> Column:
    clamped = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.log(clamped / (1 - clamped))
