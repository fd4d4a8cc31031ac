"""One regularised logistic regression per symbol."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tapewise.functions.numbers import finite_or_null
from tapewise.functions.sql import add_columns, literal, quoted
from tapewise.models.newton import compute_loss_terms, minimize, safe_scale
from tapewise.models.per_symbol import History, with_prediction, fit_groups
from tapewise.operators.profiling import PER_SYMBOL

MODEL_FIELDS = "intercept DOUBLE, centers ARRAY<DOUBLE>, scales ARRAY<DOUBLE>"


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises summed log loss plus ``penalty`` times half the squared coefficients, on standardised features.

    With ``balanced`` both labels weigh the same in total. A model row carries its own scaling, and its
    ``importances`` are the coefficients.
    """

    penalty: float = 1.0
    balanced: bool = False
    max_iterations: int = 1000

    def fit(
        self, train: DataFrame, features: Sequence[str], by: Sequence[str] = PER_SYMBOL
    ) -> DataFrame:
        """One model row for each group whose rows hold both labels."""
        penalty = self.penalty
        balanced = self.balanced
        max_iterations = self.max_iterations

        def fit_one(history: History) -> dict:
            columns, labels, facts = history
            # Measuring from the first row makes the deviation of a constant feature exactly zero.
            shifted = columns - columns[:, :1]
            offsets = shifted.mean(axis=1)
            scales = safe_scale(shifted.std(axis=1))
            scaled = (shifted.T - offsets) / scales
            weights = (
                len(labels) / (2 * np.bincount(labels)[labels])
                if balanced
                else np.ones(len(labels))
            )
            start = np.zeros((1, len(columns) + 1))
            (best,) = minimize(
                lambda model: compute_loss_terms(scaled, labels, weights, model),
                start,
                penalty,
                max_iterations,
            )
            centers = columns[:, 0] + offsets
            return {
                **facts,
                "importances": best[:-1],
                "intercept": best[-1],
                "centers": centers,
                "scales": scales,
            }

        return fit_groups(train, features, partial(map, fit_one), MODEL_FIELDS, by)

    def score(
        self, models: DataFrame, rows: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """``chances`` for the complete rows."""
        return self.chances(models, rows, features).filter("probability IS NOT NULL")

    @staticmethod
    def chances(
        models: DataFrame,
        rows: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = PER_SYMBOL,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Score with a join and one native expression, giving null on incomplete rows.

        The model columns named in ``carry`` stay on the rows.
        """
        places = f"transform({literal(list(features))}, name -> int(array_position(features, name)) - 1)"
        term = "struct(get(centers, i) AS center, get(importances, i) / get(scales, i) AS slope)"
        aligned = models.selectExpr(
            *map(quoted, [*by, *carry]),
            "intercept AS _intercept",
            f"transform({places}, i -> {term}) AS _terms",
        )
        parts = [
            f"if(_terms[{i}].slope IS NULL, 0D, ({quoted(name)} - _terms[{i}].center) * _terms[{i}].slope)"
            for i, name in enumerate(features)
        ]
        margins = add_columns(
            rows.join(aligned, list(by)),
            {"_margin": " + ".join(["_intercept", *parts])},
        )
        scored = add_columns(
            margins, {"probability": f"1 / (1 + exp(-{finite_or_null('_margin')}))"}
        )
        return with_prediction(scored).drop(
            "_intercept", "_terms", "_margin", *features
        )
