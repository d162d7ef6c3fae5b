"""Linear recurrences for systems small enough to fit in a single row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iterate_linear_recurrence(
    initial_state: Column, weights: Column, num_steps: int, offset: Column | None = None
) -> Column:
    """Iterate ``state = offset + weights * state`` for ``num_steps`` steps and return all states.

    ``initial_state`` and ``offset`` map labels to doubles, and ``weights`` is an array of ``(source, target, weight)``
    structs over the same labels. Element ``n`` of the returned array is the state after ``n`` steps.
    """

    def compute_next_value(state: Column, label: Column) -> Column:
        incoming_edges = F.filter(weights, lambda edge: edge["target"] == label)
        constant = F.lit(0.0) if offset is None else offset[label]
        return F.aggregate(
            incoming_edges,
            constant,
            lambda acc, edge: acc + edge["weight"] * state[edge["source"]],
        )

    def append_next_state(states: Column, _step: Column) -> Column:
        state = F.element_at(states, -1)
        return F.concat(
            states,
            F.array(
                F.transform_values(
                    state, lambda label, _: compute_next_value(state, label)
                )
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(num_steps)),
        F.array(initial_state),
        append_next_state,
    )
