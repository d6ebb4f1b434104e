"""Splitting the difference between two groups' means into what other columns explain and what remains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _solve(first: np.ndarray, second: np.ndarray, weight: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a symmetric system, given by its entries on one side of the diagonal, by conjugate gradients.

    Works for singular systems that have a solution, of which it finds one.
    """
    size = len(right)
    off = first != second
    diagonal = np.bincount(first[~off], weight[~off], size)
    rows, columns, values = np.r_[first, second[off]], np.r_[second, first[off]], np.r_[weight, weight[off]]
    found, left = np.zeros(size), right.copy()
    scaled = left / diagonal
    step, norm = scaled.copy(), left @ scaled
    enough = norm * 1e-26
    for _ in range(20 * size):
        if norm <= enough:
            break
        moved = np.bincount(rows, values * step[columns], size)
        length = norm / (step @ moved)
        found += length * step
        left -= length * moved
        scaled = left / diagonal
        before, norm = norm, left @ scaled
        step = scaled + norm / before * step
    return found


def explained_difference(rows: DataFrame, value: Column, member: Column, factors: list[str]) -> dict[str, float | None]:
    """What each factor adds to the difference of ``value`` between members and all others.

    ``value`` is fitted by least squares as a sum of one effect for each text of each factor (NULL is a
    text of its own) and one for being a member.  A factor's part is the mean of its effects over members
    minus that over the others.  The key ``member`` has the effect of membership itself and ``total`` the
    whole difference, which the other parts add up to.  All are None if either group is empty.

    Spark adds up the rows by pairs of texts.  Only these sums reach the driver; their number depends on
    how many codes the factors have, not on how many rows there are.
    """
    texts = [F.coalesce(F.concat(F.lit(f"{i}="), F.col(c)), F.lit(f"{i}")) for i, c in enumerate(factors)]
    texts.append(F.when(member, "member").otherwise("other"))
    keys = [f"k{i}" for i in range(len(texts))]
    # Exact sums, so the result doesn't depend on the order of rows.
    rows = rows.select(value.cast("decimal(20,14)").alias("y"), *(t.alias(k) for t, k in zip(texts, keys))).where("y IS NOT NULL")
    cells = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    pairs = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for i, a in enumerate(keys) for b in keys[i:]]
    sums = cells.select("n", "y", F.inline(F.array(*pairs))).groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").cast("double").alias("y")).orderBy("a", "b").toArrow()

    names, at = np.unique(np.r_[sums["a"].to_numpy(), sums["b"].to_numpy()].astype(str), return_inverse=True)
    if not {"member", "other"} <= set(names):
        return dict.fromkeys([*factors, "member", "total"])
    first, second = at[: len(sums)], at[len(sums) :]
    n, y = sums["n"].to_numpy().astype(float), sums["y"].to_numpy()
    own = first == second
    count, total = np.bincount(first[own], n[own], len(names)), np.bincount(first[own], y[own], len(names))
    inside, outside = np.searchsorted(names, ["member", "other"])
    mean = (total[inside] + total[outside]) / (count[inside] + count[outside])
    effects = _solve(first, second, n, total - mean * count)

    # How much more often a text stands with members than with others.
    excess = sum(sign * np.bincount(first[second == g], n[second == g], len(names)) / count[g] for g, sign in ((inside, 1), (outside, -1)))
    parts = {c: float((effects * excess)[[name.partition("=")[0] == str(i) for name in names]].sum()) for i, c in enumerate(factors)}
    parts["member"] = float(effects[inside] - effects[outside])
    parts["total"] = float(total[inside] / count[inside] - total[outside] / count[outside])
    return parts
