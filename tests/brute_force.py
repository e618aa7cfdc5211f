"""Brute-force reference implementations used to verify the operators."""

import numpy as np


def levenshtein_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[column] + 1)
            )
        previous = current
    return previous[-1]


def find_connected_components(edges) -> set[frozenset]:
    components = []
    for edge in edges:
        overlapping = [
            component for component in components if component.intersection(edge)
        ]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(frozenset(edge).union(*overlapping))
    return set(components)


def fit_day_fixed_effects(rows) -> dict:
    """Regress value on account and day dummies; return day effects relative to the first day."""
    accounts, days, values = zip(*rows)
    first_day, *later_days = sorted(set(days))
    column_index = {name: i for i, name in enumerate([*later_days, *set(accounts)])}
    design_matrix = np.zeros((len(rows), len(column_index)))
    for i, (account, day) in enumerate(zip(accounts, days)):
        design_matrix[
            i, [column_index[account], column_index.get(day, column_index[account])]
        ] = 1
    effects = np.linalg.lstsq(design_matrix, np.array(values))[0]
    return {first_day: 0.0, **dict(zip(later_days, effects))}
