"""Derived column definitions that can be applied individually or merged into shared projections."""

import math
import re
from collections.abc import Mapping
from itertools import chain, zip_longest

from pyspark.sql import DataFrame

from tapewise.functions.sql import add_columns

WINDOW_CLAUSE_PATTERN = re.compile(r"\bOVER\b", re.IGNORECASE)


class Formula:
    """Named SQL expressions grouped into steps, where each step may reference columns from earlier steps.

    Apply it with ``df.transform(formula)``. Columns whose names start with an underscore are dropped at the end.

    Each row depends on at most ``back`` preceding and ``ahead`` following rows, so a long series can be computed in
    chunks. If a formula uses a window and ``back`` is not given, its lookback is assumed to be unbounded.
    """

    def __init__(
        self, *steps: Mapping[str, str], back: float | None = None, ahead: int = 0
    ):
        if back is None:
            back = (
                math.inf
                if any(
                    WINDOW_CLAUSE_PATTERN.search(expr)
                    for step in steps
                    for expr in step.values()
                )
                else 0
            )
        self.steps = steps
        self.back = back
        self.ahead = ahead

    def __call__(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = add_columns(df, step)
        return df.drop(
            *(name for step in self.steps for name in step if name.startswith("_"))
        )

    def then(self, *formulas: "Formula") -> "Formula":
        """Chain this formula with others that depend on its columns."""
        downstream = merge_formulas(*formulas)
        return Formula(
            *self.steps,
            *downstream.steps,
            back=self.back + downstream.back,
            ahead=self.ahead + downstream.ahead,
        )


def merge_formulas(*formulas: Formula) -> Formula:
    """Merge independent formulas step by step into a single formula.

    Spark buffers a window partition once for every projection that contains window expressions. After merging, any
    number of indicators need only as many passes as the one with the most steps.
    """
    steps = []
    for parallel_steps in zip_longest(
        *(formula.steps for formula in formulas), fillvalue={}
    ):
        merged_step = {}
        for name, expr in chain.from_iterable(step.items() for step in parallel_steps):
            if merged_step.setdefault(name, expr) != expr:
                raise ValueError(f"Two formulas define the column {name} differently.")
        steps.append(merged_step)
    back = max((formula.back for formula in formulas), default=0)
    ahead = max((formula.ahead for formula in formulas), default=0)
    return Formula(*steps, back=back, ahead=ahead)
