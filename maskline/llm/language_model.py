"""A hashed maximum-entropy language model with a class-factored softmax, trained on a whole corpus.

A token is predicted in three steps: its class, its leaf within the class, and the token within the leaf. The most
frequent tokens have dedicated leaves; the rest are bucketed into shared leaves by prefix. Each shared leaf is expanded
into a subtree with one leaf per frequent token, plus one leaf split among the rare tokens by their add-one counts.
Every internal node is a softmax over hashed features of the preceding tokens: a bigram, a leaf trigram and two
skip-bigrams. The model is initialized to the unigram distribution, and training learns the effect of context.

Rows with a null id are dropped, null text is treated as empty, and texts are never truncated. Other columns may have
any name, and empty input produces an empty result.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.llm.arrays import (
    to_list_array,
    lookup_sorted,
    mix64,
    filter_offsets,
    offsets_of,
    positions_in_row,
    row_sums,
)
from maskline.llm.documents import Batches, map_batches, select_texts
from maskline.llm.maxent import (
    BRANCHING_FACTOR,
    Decisions,
    log_probabilities,
    train_weights,
)
from maskline.llm.words import hash_strings, split_on_whitespace
from maskline.sources.scratch import materialize_as_parquet

_NUM_LEAVES = BRANCHING_FACTOR**2
_NUM_SHARED_LEAVES = _NUM_LEAVES // 2
# Tokens above this relative frequency get their own context feature; the rest back off to their leaf.
_OWN_CONTEXT_SHARE = 2**-14
_END_TOKEN = " "


@dataclass(frozen=True)
class Lexicon:
    """Count statistics shipped to tasks: the frequent tokens, sorted by `ids`, and the add-one mass of each leaf.

    Leaf n is a child of internal node n // BRANCHING_FACTOR. Node f splits leaf `stems[f]` and is `depths[f]` levels
    below its class.
    """

    ids: np.ndarray
    counts: np.ndarray
    own_leaves: np.ndarray
    shared_leaves: np.ndarray
    leaf_mass: np.ndarray
    stems: np.ndarray
    depths: np.ndarray
    total: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """Model weights and lexicon, both bounded in size, plus a DataFrame of counts for tokens outside the lexicon."""

    weights: np.ndarray
    lexicon: Lexicon
    rare_counts: DataFrame


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: token i is `ids[codes[i]]`. Text t starts at `offsets[t]` and has an end token."""

    ids: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def train_language_model(
    docs: DataFrame,
    row_bits: int = 16,
    num_rounds: int = 3,
    tokens_per_trainer: int = 3_000_000,
    frequent: int = 2**21,
) -> LanguageModel:
    """Count all tokens in `docs` and train the model for one epoch.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are identified by
    64-bit hash. Duplicate rows are counted each time. Features are hashed into 2^`row_bits` weight rows.
    The corpus is split into `num_rounds` shards. Parallel trainers divide each shard, and their updates are averaged
    before the next. Only counts of tokens with a relative frequency above 1 / `frequent` are shipped to tasks, so the
    lexicon has fewer than `frequent` entries.
    """
    texts = select_texts(docs)
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "token bigint, count bigint"
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(counts, frequent)
    num_trainers = lexicon.total // (num_rounds * tokens_per_trainer) + 1
    shards = [
        texts.filter(F.pmod(F.xxhash64("doc_id"), num_rounds) == shard_id).coalesce(
            num_trainers
        )
        for shard_id in range(num_rounds)
    ]
    weights = train_weights(
        shards,
        lambda batch: _build_decisions(_tokenize(batch["text"]), lexicon, row_bits)[0],
        row_bits,
    )
    return LanguageModel(
        weights, lexicon, counts.filter(F.col("count") <= lexicon.total // frequent)
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, count of tokens seen in training (`n_known`) and two log10 probabilities.

    `score` comes from the model, and `base_score` from an add-one unigram baseline over the same `train_tokens`. An
    empty text consists of just the end token, and duplicate rows are scored individually. With no training data, all
    leaves are equally likely.
    """
    lexicon = model.lexicon
    schema = "doc_id bigint, n_tokens bigint, counts double, leaves double, rare array<bigint>"
    scored = map_batches(
        select_texts(docs),
        partial(_score_batches, weights=model.weights, lexicon=lexicon),
        schema,
    )
    scored = materialize_as_parquet(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    known_rare_tokens = scored.select("row", F.explode("rare").alias("token")).join(
        model.rare_counts.hint("shuffle_hash"), "token"
    )
    rare_stats = known_rare_tokens.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("more")
    )
    log_counts = F.col("counts") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.coalesce("known", F.lit(0))).alias(
            "n_known"
        ),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(lexicon.total + lexicon.distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("leaves")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    """Tokenize `texts`. A token's id is its hash, with its shared-leaf bucket in the low bits."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.spellings, pa.array([_END_TOKEN], words.spellings.type)]
    )
    prefixes = pc.utf8_slice_codeunits(vocabulary, 0, 2).dictionary_encode()
    buckets = (
        hash_strings(prefixes.dictionary).view(np.int64)[prefixes.indices.to_numpy()]
        % _NUM_SHARED_LEAVES
    )
    ids = hash_strings(vocabulary).view(np.int64) & -_NUM_SHARED_LEAVES | buckets
    codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
    return _Tokens(ids, codes, words.offsets + np.arange(len(words.offsets)))


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes, minlength=len(tokens.ids))
        yield pa.record_batch(
            {"token": tokens.ids[counts > 0], "count": counts[counts > 0]}
        )


def _build_lexicon(counts: DataFrame, frequent: int) -> Lexicon:
    token_counts, distinct_counts = np.zeros((2, _NUM_SHARED_LEAVES), np.int64)
    for bucket, *sums in (
        counts.groupBy(F.pmod("token", _NUM_SHARED_LEAVES))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        token_counts[bucket], distinct_counts[bucket] = sums
    frequent_tokens = (
        counts.filter(F.col("count") > int(token_counts.sum()) // frequent)
        .toArrow()
        .sort_by("token")
    )
    ids = frequent_tokens["token"].to_numpy()
    frequent_counts = frequent_tokens["count"].to_numpy()

    # Each shared leaf reserves one count for unseen tokens. Leaves of similar mass are grouped into a class.
    top_tokens = np.argsort(-frequent_counts, kind="stable")[
        : _NUM_LEAVES - _NUM_SHARED_LEAVES
    ]
    mass = np.zeros(_NUM_LEAVES)
    mass[:_NUM_SHARED_LEAVES] = token_counts + distinct_counts + 1
    np.subtract.at(
        mass, ids[top_tokens] % _NUM_SHARED_LEAVES, frequent_counts[top_tokens] + 1
    )
    mass[_NUM_SHARED_LEAVES:][: len(top_tokens)] = frequent_counts[top_tokens] + 1
    by_mass = np.argsort(-mass, kind="stable")
    leaves = np.argsort(by_mass)
    own_leaves = np.full(len(ids), -1, np.int32)
    own_leaves[top_tokens] = leaves[_NUM_SHARED_LEAVES:][: len(top_tokens)]
    totals = int(token_counts.sum()), int(distinct_counts.sum())
    tree = _expand_shared_leaves(
        ids, frequent_counts, own_leaves, leaves[:_NUM_SHARED_LEAVES], mass[by_mass]
    )
    return Lexicon(ids, frequent_counts, *tree, *totals)


def _expand_shared_leaves(
    ids: np.ndarray,
    counts: np.ndarray,
    own_leaves: np.ndarray,
    shared_leaves: np.ndarray,
    mass: np.ndarray,
) -> tuple:
    """Return the lexicon tree with shared leaves expanded into heap-layout subtrees, most frequent tokens on top."""
    own_leaves = own_leaves.copy()
    shared_leaves = shared_leaves.copy()
    masses = [mass]
    parents = [-1] * BRANCHING_FACTOR
    depths = [0] * BRANCHING_FACTOR
    buckets = np.where(own_leaves < 0, ids % _NUM_SHARED_LEAVES, -1)
    for bucket in np.unique(buckets[buckets >= 0]):
        members = np.flatnonzero(buckets == bucket)
        root = len(parents)
        leaf_masses = np.append(
            counts[members] + 1,
            mass[shared_leaves[bucket]] - (counts[members] + 1).sum(),
        )
        num_nodes = math.ceil(len(members) / (BRANCHING_FACTOR - 1))
        positions = num_nodes - 1 + np.argsort(np.argsort(-leaf_masses, kind="stable"))
        heap = np.zeros(num_nodes * BRANCHING_FACTOR)
        heap[positions] = leaf_masses
        for node in range(num_nodes - 1, 0, -1):
            heap[node - 1] = heap[node * BRANCHING_FACTOR :][:BRANCHING_FACTOR].sum()
        for parent in [
            shared_leaves[bucket],
            *range(root * BRANCHING_FACTOR, root * BRANCHING_FACTOR + num_nodes - 1),
        ]:
            parents.append(parent)
            depths.append(depths[parent // BRANCHING_FACTOR] + 1)
        own_leaves[members], shared_leaves[bucket] = (
            root * BRANCHING_FACTOR + positions[:-1],
            root * BRANCHING_FACTOR + positions[-1],
        )
        masses.append(heap)
    return (
        own_leaves,
        shared_leaves,
        np.concatenate(masses),
        np.array(parents),
        np.array(depths),
    )


def _build_decisions(
    tokens: _Tokens, lexicon: Lexicon, row_bits: int
) -> tuple[Decisions, np.ndarray, np.ndarray]:
    """Return the class-to-leaf decisions for every token, and each distinct token's leaf and count (0 if rare)."""
    entries = lookup_sorted(lexicon.ids, np.arange(len(lexicon.ids)), tokens.ids, -1)
    counts = np.append(lexicon.counts, 0)[entries]
    own_leaves = np.append(lexicon.own_leaves, -1)[entries]
    leaf_ids = np.where(
        own_leaves >= 0,
        own_leaves,
        lexicon.shared_leaves[tokens.ids % _NUM_SHARED_LEAVES],
    )
    depths = lexicon.depths[leaf_ids // BRANCHING_FACTOR]
    paths = np.zeros((len(leaf_ids), depths.max() + 1), np.uint32)
    ancestors = leaf_ids
    for depth in range(depths.max(), -1, -1):
        paths[:, depth], ancestors = ancestors, np.where(
            depths >= depth, lexicon.stems[ancestors // BRANCHING_FACTOR], ancestors
        )
    context_ids = mix64(
        np.where(counts > lexicon.total * _OWN_CONTEXT_SHARE, tokens.ids, paths[:, 0])
    ).astype(np.uint32)
    leaves = paths[tokens.codes, 0]
    contexts = context_ids[tokens.codes]
    positions = positions_in_row(tokens.offsets)

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        return np.where(
            positions >= offset, np.roll(values, offset), np.uint32(_NUM_LEAVES)
        )

    trigrams = lag(leaves, 2) * (_NUM_LEAVES + 1) + lag(leaves, 1)
    features = np.array(
        [lag(contexts, 1), trigrams, lag(contexts, 2), lag(contexts, 3)]
    )
    # Softmax 0 predicts the class, and softmax 1 + f predicts the child of internal node f.
    choices = np.column_stack(
        [paths[:, 0] // BRANCHING_FACTOR, paths + BRANCHING_FACTOR]
    )
    path_lengths = depths[tokens.codes] + 2
    softmax_ids, targets = np.divmod(
        choices[tokens.codes][np.arange(choices.shape[1]) < path_lengths[:, None]],
        BRANCHING_FACTOR,
    )
    mass_by_node = lexicon.leaf_mass.reshape(-1, BRANCHING_FACTOR)
    priors = np.vstack([mass_by_node[:BRANCHING_FACTOR].sum(axis=1), mass_by_node])
    decisions = Decisions.of(
        np.repeat(features, path_lengths, axis=1),
        softmax_ids,
        targets,
        priors,
        row_bits,
    )
    return decisions, leaf_ids, counts


def _score_batches(batches: Batches, weights: np.ndarray, lexicon: Lexicon) -> Batches:
    """Yield partial scores for each text.

    `counts` sums the log10 add-one counts of frequent tokens, `leaves` sums log10(leaf probability / leaf mass), and
    `rare` lists the tokens whose counts still need to be looked up.
    """
    for batch in batches:
        ids, codes, offsets = tokens = _tokenize(batch["text"])
        decisions, leaves, counts = _build_decisions(
            tokens, lexicon, len(weights).bit_length() - 1
        )
        decision_offsets = offsets_of(
            lexicon.depths[leaves // BRANCHING_FACTOR][codes] + 2
        )
        leaf_log_probs = row_sums(
            log_probabilities(weights, decisions), decision_offsets[offsets]
        ) / math.log(10)
        is_rare = (counts == 0)[codes]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "counts": row_sums(np.log10(counts + 1)[codes], offsets),
                "leaves": leaf_log_probs
                - row_sums(np.log10(lexicon.leaf_mass[leaves])[codes], offsets),
                "rare": to_list_array(
                    ids[codes[is_rare]], filter_offsets(is_rare, offsets)
                ),
            }
        )
