"""Batched forward-backward algorithm for linear chains."""

import numpy as np

from maskline.llm.arrays import offsets_of, row_indices, positions_in_row


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition count per label pair.

    The weight of a label sequence is the product of its `potentials[position, label]` and
    `transitions[label, next label]`. Chains start at `offsets` and must be non-empty. They are sorted by length
    internally, so the chains still active at each step form a contiguous slice.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = offsets_of(batch_sizes)
    order = offsets[np.argsort(-lengths, kind="stable")][
        positions_in_row(step_offsets)
    ] + row_indices(step_offsets)
    potentials = potentials.take(order, axis=0)
    ones = np.ones_like(transitions)

    def get_step_slice(step: int, num_chains: int) -> slice:
        return slice(step_offsets[step], step_offsets[step] + num_chains)

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values @ ones)

    forward = normalize(potentials)
    for step, num_chains in enumerate(batch_sizes[1:], start=1):
        current = get_step_slice(step, num_chains)
        previous = get_step_slice(step - 1, num_chains)
        forward[current] = normalize(
            forward[previous] @ transitions * potentials[current]
        )

    backward = np.ones_like(forward)
    transition_counts = np.zeros_like(transitions)
    for step in range(len(batch_sizes) - 1, 0, -1):
        current = get_step_slice(step, batch_sizes[step])
        previous = get_step_slice(step - 1, batch_sizes[step])
        weighted_backward = backward[current] * potentials[current]
        unscaled_backward = weighted_backward @ transitions.T
        normalizers = (forward[previous] * unscaled_backward) @ ones
        transition_counts += (forward[previous] / normalizers).T @ weighted_backward
        backward[previous] = unscaled_backward / normalizers

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward * backward).take(
        inverse_order, axis=0
    ), transition_counts * transitions
