"""Class labels and SQL expressions for binning and label encoding."""

import re
from collections.abc import Sequence

from tapewise.functions.sql import literal

# Labels ordered from bearish to bullish. The fourth has a hyphen in news vendor data and an underscore in price movements.
SENTIMENT_LABELS = (
    "Bearish",
    "Somewhat-Bearish",
    "Neutral",
    "Somewhat-Bullish",
    "Bullish",
)
MOVEMENT_LABELS = (
    "Bearish",
    "Somewhat-Bearish",
    "Neutral",
    "Somewhat_Bullish",
    "Bullish",
)
ALL_LABELS = (
    "Bearish",
    "Somewhat-Bearish",
    "Neutral",
    "Somewhat-Bullish",
    "Somewhat_Bullish",
    "Bullish",
)
SIGNAL_LEVELS = ("Sell", "Underperform", "Hold", "Buy", "Strong Buy")
DIRECTION_LABELS = ("Down", "Up")

# Next-day return thresholds, in percent, for the somewhat and fully bearish or bullish classes.
MILD_MOVE_PCT = 0.15
STRONG_MOVE_PCT = 0.35

# Bin edges for the four annualised volatility regimes.
VOLATILITY_EDGES = (0.0, 0.1, 0.2, 0.3, 1.0)

# Prices and averages that differ by less than this are treated as equal.
PRICE_TOLERANCE = 1e-9


def label_column(label: str) -> str:
    """Convert a class label to a column name, e.g. ``Somewhat-Bearish`` to ``somewhat_bearish``."""
    return re.sub(r"\W", "_", label.lower())


def movement_label(return_pct: str) -> str:
    """Map a percentage return to one of five labels. Boundary values take the stronger class; null stays null."""
    conditions = (
        f"<= {literal(-STRONG_MOVE_PCT)}",
        f"<= {literal(-MILD_MOVE_PCT)}",
        f"< {literal(MILD_MOVE_PCT)}",
        f"< {literal(STRONG_MOVE_PCT)}",
        "IS NOT NULL",
    )
    branches = (
        f"WHEN {return_pct} {condition} THEN {literal(label)}"
        for condition, label in zip(conditions, MOVEMENT_LABELS)
    )
    return f"CASE {' '.join(branches)} END"


def right_closed_bin(expr: str, edges: Sequence[float]) -> str:
    """Return the zero-based index of the ``(edge, next edge]`` bin containing the value, or null if out of range."""
    branches = (
        f"WHEN {expr} <= {literal(float(edge))} THEN {index}"
        for index, edge in enumerate(edges[1:])
    )
    return f"CASE WHEN {expr} <= {literal(float(edges[0]))} THEN NULL {' '.join(branches)} END"


def market_phase_code(close: str, fast_ma: str, slow_ma: str) -> str:
    """Encode the market phase as 0 (bear), 1 (correction), 2 (neutral), 3 (recovery) or 4 (bull).

    A close above the fast moving average adds 3, and a fast moving average above the slow one adds 1.
    Ties and null averages are neutral.
    """
    tolerance = literal(PRICE_TOLERANCE)
    has_no_ties = f"abs({close} - {fast_ma}) >= {tolerance} AND abs({fast_ma} - {slow_ma}) >= {tolerance}"
    return f"CASE WHEN {has_no_ties} THEN 3 * int({close} > {fast_ma}) + int({fast_ma} > {slow_ma}) ELSE 2 END"


def encode_label(label: str, classes: Sequence[str]) -> str:
    """Return the label's zero-based index in ``classes``, or null for an unknown label."""
    return f"int(nullif(array_position({literal(list(classes))}, {label}), 0) - 1)"


def decode_label(code: str, classes: Sequence[str]) -> str:
    """Return the label for a class index. This is the inverse of ``encode_label``."""
    return f"get({literal(list(classes))}, {code})"
