"""Softmax classifier over hashed features, trained by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Each task runs stochastic gradient ascent on its partition from the same initial weights, and Spark averages the
resulting deltas. For each row of the weight matrix, the average is weighted by how often each task used that row.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskline.llm.arrays import to_binary_array, get_byte_buffers, mix64
from maskline.llm.documents import Batches, map_batches

BRANCHING_FACTOR = 16

_MINIBATCH_SIZE = 4096
# A row's learning rate is 1 / (prior + curvature * use count): a Newton step for a Gaussian prior of this precision.
_PRIOR, _CURVATURE = 16, 0.25
_NUM_BLOCKS = 16
_TASKS_PER_MERGE = 256
_UPDATE_SCHEMA = "block int, update binary"


class Decisions(NamedTuple):
    """Decision i has weight rows `rows[:, i]`, biases `log_priors[questions[i]]` and target class `answers[i]`."""

    rows: np.ndarray
    questions: np.ndarray
    answers: np.ndarray
    log_priors: np.ndarray

    @staticmethod
    def of(
        features: np.ndarray,
        questions: np.ndarray,
        answers: np.ndarray,
        priors: np.ndarray,
        row_bits: int,
    ):
        """Hash each (32-bit feature, question) pair to a weight row. `priors` need not be normalized."""
        hash_coeffs = (
            (mix64(np.arange(3 * len(features))) | 1)
            .astype(np.uint32)
            .reshape(3, -1, 1)
        )
        rows = (
            features * hash_coeffs[0] + questions * hash_coeffs[1] + hash_coeffs[2]
        ) >> (32 - row_bits)
        prior_probs = priors / priors.sum(axis=1, keepdims=True).clip(min=1)
        return Decisions(
            rows,
            questions,
            answers,
            np.log(prior_probs.clip(min=1e-30)).astype(np.float32),
        )

    def steps(self) -> Iterable["Decisions"]:
        for start in range(0, len(self.answers), _MINIBATCH_SIZE):
            span = slice(start, start + _MINIBATCH_SIZE)
            yield Decisions(
                self.rows[:, span].astype(int),
                self.questions[span],
                self.answers[span],
                self.log_priors,
            )


def log_probabilities(weights: np.ndarray, decisions: Decisions) -> np.ndarray:
    """Return the natural log probability of each decision's target class."""
    log_probs = []
    for minibatch in decisions.steps():
        exp_logits, normalizers = _softmax_terms(weights, minibatch)
        log_probs.append(
            np.log(
                exp_logits[np.arange(len(normalizers)), minibatch.answers] / normalizers
            )
        )
    return np.concatenate(log_probs)


def train_weights(
    splits: Iterable[DataFrame],
    decide: Callable[[pa.RecordBatch], Decisions],
    row_bits: int,
) -> np.ndarray:
    """Train weights with one parameter mixing round per split. `decide` converts a record batch to `Decisions`."""
    weights = np.zeros((2**row_bits, BRANCHING_FACTOR), np.float32)
    use_counts = np.zeros(2**row_bits, np.float32)
    for split in splits:
        updates = map_batches(
            split,
            partial(
                _run_gradient_ascent,
                decide=decide,
                start=weights,
                earlier_uses=use_counts,
            ),
            _UPDATE_SCHEMA,
        )
        # Aggregate in two stages so that no single task receives updates from all the others.
        grouped_updates = updates.withColumn(
            "lane", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        )
        subtotals = map_batches(
            grouped_updates.repartition("block", "lane"), _sum_updates, _UPDATE_SCHEMA
        )
        totals = (
            map_batches(subtotals.repartition("block"), _sum_updates, _UPDATE_SCHEMA)
            .toArrow()
            .sort_by("block")
        )
        if len(totals):
            sums = (
                get_byte_buffers(totals["update"].combine_chunks())[0]
                .view(np.float32)
                .reshape(len(weights), -1)
            )
            weights = weights + sums[:, :BRANCHING_FACTOR] / sums[
                :, BRANCHING_FACTOR, None
            ].clip(min=1)
            use_counts = use_counts + sums[:, BRANCHING_FACTOR] / sums[
                :, BRANCHING_FACTOR + 1
            ].clip(min=1)
    return weights


def _softmax_terms(
    weights: np.ndarray, minibatch: Decisions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators and denominators."""
    logits = minibatch.log_priors.take(minibatch.questions, axis=0)
    for rows in minibatch.rows:
        logits += weights.take(rows, axis=0)
    exp_logits = np.exp(logits, out=logits)
    return exp_logits, exp_logits @ np.ones(BRANCHING_FACTOR, np.float32)


def _run_gradient_ascent(
    batches: Batches, decide: Callable, start: np.ndarray, earlier_uses: np.ndarray
) -> Batches:
    """Train on one partition and yield (delta * use count, use count, used flag) per weight row, in blocks."""
    weights = start.copy()
    use_counts = np.zeros(len(start))
    # Viewing pairs of weights as complex numbers halves the number of scatter-add operations.
    weight_pairs = weights.view(np.complex64).ravel()
    pair_offsets = np.arange(BRANCHING_FACTOR // 2)
    for batch in batches:
        for minibatch in decide(batch).steps():
            exp_logits, normalizers = _softmax_terms(weights, minibatch)
            gradients = exp_logits * (-1 / normalizers)[:, None]
            gradients[np.arange(len(normalizers)), minibatch.answers] += 1
            for rows in minibatch.rows:
                np.add.at(use_counts, rows, 1.0)
                step_sizes = (
                    1 / (_PRIOR + _CURVATURE * (earlier_uses[rows] + use_counts[rows]))
                ).astype(np.float32)
                deltas = (gradients * step_sizes[:, None]).view(np.complex64)
                np.add.at(
                    weight_pairs,
                    (rows[:, None] * len(pair_offsets) + pair_offsets).ravel(),
                    deltas.ravel(),
                )
    if use_counts.any():
        update = np.column_stack(
            [(weights - start) * use_counts[:, None], use_counts, use_counts > 0]
        ).astype(np.float32)
        yield _to_update_batch(np.arange(_NUM_BLOCKS), update)


def _sum_updates(batches: Batches) -> Batches:
    sums = {}
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["block"]] = sums.get(row["block"], 0) + np.frombuffer(
                row["update"], np.float32
            )
    if sums:
        yield _to_update_batch(list(sums), np.array(list(sums.values())))


def _to_update_batch(block_ids, values: np.ndarray) -> pa.RecordBatch:
    updates = to_binary_array(
        values.ravel(), np.arange(len(block_ids) + 1) * (values.size // len(block_ids))
    )
    return pa.record_batch(
        {"block": pa.array(block_ids, pa.int32()), "update": updates}
    )
