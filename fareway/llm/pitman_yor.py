"""Seating customers in the restaurants of a hierarchical Pitman-Yor model.

Every context is a restaurant whose customers are the words seen after it.  A
customer who opens a new table sends one customer to the parent restaurant, so
contexts share what they know of a word.

Who sits where is unknown and is drawn by Gibbs sampling: each step draws the
tables of one dish anew, given those of all others.
"""

from __future__ import annotations

from functools import cache

import numpy as np

DISCOUNT = 0.75
STRENGTH = 1.0
#: Up to so many customers of a dish, tables are drawn from their exact distribution.
EXACT = 1000


@cache
def log_seatings(most: int = EXACT) -> np.ndarray:
    """The log weight of all ways to seat n customers at t tables, in row n and column t - 1."""
    weights = np.full((most + 1, most), -np.inf)
    weights[1, 0] = 0
    for n in range(1, most):
        t = np.arange(1, n + 1)
        weights[n + 1, :n] = weights[n, :n] + np.log(n - DISCOUNT * t)
        weights[n + 1, 1 : n + 1] = np.logaddexp(weights[n + 1, 1 : n + 1], weights[n, :n])
    return weights


def uniform(sweep: int, chain: int, *keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 drawn by keys, sweep and chain, so that a part computed again draws the same."""
    mixed = np.full(len(keys[0]), sweep << 8 | chain, np.uint64)
    for key in keys:
        mixed = (mixed ^ key.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(31)
    return (mixed >> np.uint64(11)) * 2.0**-53


def many_tables(customers: int, opening: float, draw: float) -> int:
    """A draw for a dish with very many customers.

    Tables then have nearly independent sizes; the mean number of tables is the one
    at which the sizes add up to the customers.
    """
    low, high = -700.0, 0.0  # the log of the share by which large tables are damped
    for _ in range(60):
        middle = (low + high) / 2
        if np.log(opening) + np.log(-np.expm1(middle)) - (1 - DISCOUNT) * middle > np.log(customers):
            low = middle
        else:
            high = middle
    mean = -opening / DISCOUNT * np.expm1(DISCOUNT * low)
    return 1 + int(np.random.default_rng(int(draw * 2**53)).binomial(customers - 1, min(mean / customers, 1.0)))


def seat(customers: np.ndarray, opening: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """The number of tables of each dish, drawn given its customers.

    `opening` is the weight with which a customer opens a table of that dish,
    against its size less `DISCOUNT` for each table there.  `draws` are uniform numbers.
    """
    tables = np.minimum(customers, 1)
    opening = np.broadcast_to(opening, customers.shape)
    order = np.argsort(customers, kind="stable")
    counts, starts = np.unique(customers[order], return_index=True)
    for count, rows in zip(counts.tolist(), np.split(order, starts[1:])):
        if count > EXACT:
            tables[rows] = [many_tables(count, a, u) for a, u in zip(opening[rows].tolist(), draws[rows].tolist())]
        elif count > 1:
            weights = log_seatings()[count, :count] + np.log(opening[rows])[:, None] * np.arange(1, count + 1)
            below = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
            tables[rows] = 1 + (below[:, :-1] <= draws[rows, None] * below[:, -1:]).sum(axis=1)
    return tables
