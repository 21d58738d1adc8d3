"""Ridge logistic regression on a sparse two-way table of counts.

The table is a DataFrame with one `term` per row and its `cells`, an array of (column index, trials, successes).
A column's *level* is the intercept plus its effect; at the optimum, the intercept is the mean level. For fixed levels,
each row's effect can be solved independently. Tasks therefore solve their own rows and return per-column derivative
sums, from which the driver computes the next Newton step. It uses conjugate gradients, so the Hessian is never formed.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 200
_MAX_CG_ITERATIONS = 100

# Relative tolerance of the conjugate gradient solve, and the step size below which the fit has converged.
_STEP_ERROR, _LAST_STEP = 0.01, 1e-8
# The quadratic approximation of the loss is unreliable for larger steps.
_MAX_STEP_SIZE = 4.0

_DERIVATIVE_COLUMNS = ("slope", "own", "together", "along")


def fit_column_levels(table: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Fit the levels by Newton's method from `levels`, halving any step that far overshoots the minimum along it."""
    derivatives = _compute_derivatives(table, levels)
    for _ in range(_MAX_STEPS):
        step = _newton_step(table, levels, derivatives)
        if np.abs(step).max() < _LAST_STEP:
            return levels - step
        step *= min(1, _MAX_STEP_SIZE / np.abs(step).max())
        while (next_derivatives := _compute_derivatives(table, levels - step))[
            "slope"
        ] @ step < -0.5 * derivatives["slope"] @ step:
            step /= 2
        levels = levels - step
        derivatives = next_derivatives
    raise ArithmeticError(f"The fit did not converge in {_MAX_STEPS} steps")


def fit_row_effects(table: DataFrame, levels: np.ndarray) -> DataFrame:
    """Return each row's `term` and its optimal `effect` for the given levels."""

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "term": batch["term"],
                    "effect": _solve_row_effects(*_unpack_cells(batch), levels),
                }
            )

    return table.mapInArrow(solve_partition, "term string, effect double")


def _newton_step(
    table: DataFrame, levels: np.ndarray, derivatives: dict[str, np.ndarray]
) -> np.ndarray:
    """Solve Hessian @ step = gradient by preconditioned conjugate gradients, scanning the table once per iteration."""

    def precondition(vector: np.ndarray) -> np.ndarray:
        # The row effects can offset most of a uniform shift of all levels, so that direction is scaled separately.
        return vector / derivatives["own"] + vector.sum() / max(
            derivatives["together"].sum(), 1e-12
        )

    step = np.zeros(len(levels))
    residual = derivatives["slope"]
    direction = precondition(residual)
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(_MAX_CG_ITERATIONS):
        if norm_sq <= _STEP_ERROR**2 * initial_norm_sq:
            break
        hessian_product = _compute_derivatives(table, levels, direction)["along"]
        alpha = norm_sq / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        previous_norm_sq = norm_sq
        norm_sq = residual @ precondition(residual)
        direction = precondition(residual) + norm_sq / previous_norm_sq * direction
    return step


def _compute_derivatives(
    table: DataFrame, levels: np.ndarray, direction: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Differentiate the penalized loss with respect to the levels in one table scan, with the row effects profiled out.

    Returns the gradient (`slope`) and the Hessian's diagonal (`own`), row sums (`together`) and product with
    `direction` (`along`).
    """
    direction = np.zeros(len(levels)) if direction is None else direction
    schema = ", ".join(
        ["column bigint", *(f"{name} double" for name in _DERIVATIVE_COLUMNS)]
    )
    partial_sums_df = table.mapInArrow(
        partial(_compute_partition_derivatives, levels=levels, direction=direction),
        schema,
    )
    totals = (
        partial_sums_df.groupBy("column")
        .agg(*(F.sum(name).alias(name) for name in _DERIVATIVE_COLUMNS))
        .toArrow()
        .sort_by("column")
    )
    penalty_terms = levels - levels.mean(), 1, 0, direction - direction.mean()
    return {
        name: totals[name].to_numpy() + penalty
        for name, penalty in zip(_DERIVATIVE_COLUMNS, penalty_terms)
    }


def _compute_partition_derivatives(
    batches: Iterable[pa.RecordBatch], levels: np.ndarray, direction: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, columns, trials, successes = cells = _unpack_cells(batch)
        log_odds = levels[columns] + _solve_row_effects(*cells, levels)[rows]
        weights = trials * _sigmoid(log_odds) * _sigmoid(-log_odds)
        row_curvature = (1 + np.bincount(rows, weights))[rows]
        cell_direction = direction[columns]
        cell_derivatives = (
            _residuals(trials, successes, log_odds),
            weights * (1 - weights / row_curvature),
            weights / row_curvature,
            weights
            * (
                cell_direction
                - np.bincount(rows, weights * cell_direction)[rows] / row_curvature
            ),
        )
        unique_columns, inverse = np.unique(columns, return_inverse=True)
        yield pa.record_batch(
            [
                unique_columns,
                *(np.bincount(inverse, values) for values in cell_derivatives),
            ],
            ["column", *_DERIVATIVE_COLUMNS],
        )


def _unpack_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of each cell's row index, column index, trials and successes."""
    fields = batch["cells"].value_parent_indices(), *batch["cells"].flatten().flatten()
    return tuple(field.to_numpy() for field in fields)


def _solve_row_effects(
    rows: np.ndarray,
    columns: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Solve each row's effect by bisection. For a row with n trials, the gradient increases and has a root in [-n, n]."""
    high = np.bincount(rows, trials)
    low = -high
    for _ in range(96):
        effects = (low + high) / 2
        is_too_high = (
            np.bincount(
                rows, _residuals(trials, successes, levels[columns] + effects[rows])
            )
            + effects
            > 0
        )
        low = np.where(is_too_high, low, effects)
        high = np.where(is_too_high, effects, high)
    return (low + high) / 2


def _residuals(
    trials: np.ndarray, successes: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return expected minus observed successes, without losing precision for probabilities near 1."""
    return (trials - successes) * _sigmoid(log_odds) - successes * _sigmoid(-log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
