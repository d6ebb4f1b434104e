"""Predicting a yes-or-no outcome from coded columns, each code adding its own effect to the log odds.

Rows are first counted by their combination of codes.  The model then takes one column after the other
and moves the effects of its codes until the expected outcomes of each code match the counted ones,
given the effects of all other columns.  Every step is one small aggregation, whose sums are exact
decimals, so the same rows give the same model in whatever order they are read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.session import shared_folder

#: The columns take turns until no effect moves by more than this, or they have had this many.
CLOSE, MOST_TURNS = 0.05, 20


def numeric_code(text: Column | str, digits: int) -> Column:
    """A code of at most ``digits`` digits as its number plus one; 0 for all other texts and NULL."""
    text = F.trim(text)
    return F.when(text.rlike(rf"^[0-9]{{1,{digits}}}\z"), text.cast("int") + 1).otherwise(F.lit(0))


def letter_code(text: Column | str) -> Column:
    """A code of two letters as a number from 1 to 676, whatever their case; 0 for all other texts and NULL."""
    text = F.upper(F.trim(text))
    first, second = F.ascii(text) - 65, F.ascii(F.substring(text, 2, 1)) - 65
    return F.when(text.rlike(r"^[A-Z]{2}\z"), first * 26 + second + 1).otherwise(F.lit(0))


def _log_odds(share: np.ndarray | float) -> np.ndarray | float:
    return np.log(share) - np.log1p(-share)


@dataclass
class AdditiveModel:
    """The log odds of the outcome: ``base`` plus one effect for the code of each column."""

    base: float
    effects: dict[str, np.ndarray]

    def probability(self) -> Column:
        """The predicted probability for rows that have the columns the model was fitted to."""
        total = F.lit(self.base)
        for name, effects in self.effects.items():
            # One literal array, looked up by position.
            table = F.split(F.lit(",".join(map(repr, effects.tolist()))), ",").cast("array<double>")
            total = total + F.get(table, F.col(name))
        return 1 / (1 + F.exp(-total))


def fit_additive_model(rows: DataFrame, outcome: Column, sizes: Mapping[str, int], *, prior: float) -> AdditiveModel:
    """Fit effects to ``rows``, whose columns named in ``sizes`` hold numbers from 0 to below their size.

    ``prior`` rows without an effect are added to each code in thought, which draws the effects of rare
    codes towards none.  The sizes bound what reaches the driver.  Without rows, or if the outcome
    always or never occurs, every prediction is (nearly) its smoothed share.
    """
    shared_folder(rows.sparkSession)
    groups = rows.groupBy(*sizes).agg(F.count("*").alias("n"), F.count_if(outcome).alias("y")).checkpoint()
    total = groups.agg(F.sum("n").alias("n"), F.sum("y").alias("y")).first()
    share = ((total["y"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    model = AdditiveModel(float(_log_odds(share)), {name: np.zeros(size) for name, size in sizes.items()})
    moved = {name: CLOSE + 1 for name in sizes} if total["n"] else {}
    for name in list(sizes) * MOST_TURNS:
        if all(by <= CLOSE for by in moved.values()):
            break
        expected = F.sum((F.col("n") * model.probability()).cast("decimal(38,12)"))
        found = groups.groupBy(name).agg(F.sum("n").alias("n"), F.sum("y").alias("y"), expected.alias("expected")).collect()
        codes = np.array([r[name] for r in found])
        n, y, e = (np.array([float(r[c]) for r in found]) for c in ("n", "y", "expected"))
        effects = model.effects[name]
        without = 1 / (1 + np.exp(-model.base - effects[codes]))
        change = _log_odds((y + prior * share) / (n + prior)) - _log_odds((e + prior * without) / (n + prior))
        effects[codes] += change
        moved[name] = np.abs(change).max()
    return model
