"""Quality filtering with two fixed thresholds and robust multivariate outlier detection per peer group.

Each text is mapped to a feature vector of transformed statistics. For every language and source, the minimum
covariance determinant (MCD) estimator (Rousseeuw and Van Driessen, 1999) fits the most concentrated two thirds of the
vectors (the *support*), so low-quality documents cannot bias the estimate they are scored against. Documents with a
large Mahalanobis distance are rejected.

Multiple initializations are tried on a sample of each group. Concentration steps (C-steps) then refine the best one on
all documents. Each step is a Spark aggregation of moments over narrow distance bins, so no task holds a whole group.

Estimates for small groups are unreliable, so each is shrunk towards the language estimate, which is in turn shrunk
towards the corpus estimate. The weight of a group's own estimate grows smoothly with its size.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewise.functions.sql import literal, aggregate_by
from tapewise.llm.measures import COUNTS, text_counts
from tapewise.llm.sampling import bounded_sample
from tapewise.operators.ordering import join_group_values
from tapewise.sources.tables import stage

# For each statistic: a transform that is roughly normal on prose, and its variance due to sampling noise in the counts.
STATISTICS = {
    "length": ("ln(n_words)", "1 / n_words"),
    "word_length": ("ln(word_chars / n_words)", "1 / word_chars"),
    "line_length": ("ln(n_words / (n_line_breaks + 1))", "1 / (n_line_breaks + 1)"),
    "symbols": ("sqrt(n_symbols / word_chars)", "1 / (4 * word_chars)"),
    "punctuation": ("sqrt(n_punctuation / word_chars)", "1 / (4 * word_chars)"),
    "upper_case": ("sqrt(n_upper / word_chars)", "1 / (4 * word_chars)"),
    "digits": ("sqrt(n_digits / word_chars)", "1 / (4 * word_chars)"),
    "duplicate_lines": (
        "sqrt(n_dup_lines / (n_line_breaks + 1))",
        "1 / (4 * (n_line_breaks + 1))",
    ),
    "repetition": ("sqrt(n_repeat_words / n_words)", "1 / (4 * n_words)"),
}
DIMENSION = len(STATISTICS)
TRIL_INDICES = np.tril_indices(DIMENSION)

PROFILE_SCHEMA = "peers string, centre array<double>, whitening array<double>, log_det double, moving boolean"
BANDS_PER_OCTAVE = 64

# C-steps have converged when the log-determinant decreases by less than this.
TOLERANCE = 0.005


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def consistency_factor(fraction: float) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``fraction``."""
    if fraction >= 1:
        return 1.0
    variance = 2 / (9 * (DIMENSION + 2))
    scaled_quantile = chi_square_quantile(fraction, DIMENSION) / (DIMENSION + 2)
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(
        scaled_quantile ** (1 / 3)
    )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and estimator settings for quality filtering.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them are
    repeated. Otherwise it is rejected if its distance from its peer group (the documents with the same language and
    source) has a p-value below ``rarity``, assuming normality.

    ``support`` is the MCD support fraction. ``trusted_peers`` is the group size at which a group's estimate and its
    parent's have equal weight. ``starts`` random initializations are tried on ``start_rows`` documents per group before
    C-steps run on the full data.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    rarity: float = 1e-6
    support: float = 2 / 3
    trusted_peers: float = 30
    starts: int = 30
    start_rows: int = 1500

    def __post_init__(self):
        if not (
            0.5 <= self.support <= 1 and 0 < self.rarity < 1 and self.min_words >= 1
        ):
            raise ValueError(
                "Support lies from 0.5 to 1 and rarity between 0 and 1, and texts need words."
            )


def variance_floor(vectors: DataFrame) -> np.ndarray:
    """Estimate the diagonal regularization matrix added to every covariance, from all ``vectors`` and their counts.

    The support can have zero variance when it consists of duplicates, or when a statistic is zero in most texts. A
    single digit would then give an infinite distance. The floor is the sampling variance of a typical text's counts,
    plus the variance that puts a typical nonzero value two standard deviations out, weighted by the fraction of zeros.
    """
    geomean = "nvl(exp(avg(ln({}))), 0)".format
    floor_exprs = (
        f"{geomean(variance)} + nvl(avg(int({name} = 0)), 1) * {geomean(f'{name} * {name} / 4')}"
        for name, (_, variance) in STATISTICS.items()
    )
    return np.diag(vectors.selectExpr(*floor_exprs).first())


def fit_fast_mcd(
    points: np.ndarray, floor: np.ndarray, n_support: int, n_starts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the ``n_support`` points with the smallest determinant found by FAST-MCD."""
    rng = np.random.default_rng(0)

    def moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre = rows.mean(axis=0)
        return centre, (rows - centre).T @ (rows - centre) / len(rows)

    def log_det(estimate: tuple[np.ndarray, np.ndarray]) -> float:
        return np.linalg.slogdet(estimate[1] + floor)[1]

    def run_c_steps(
        estimate: tuple[np.ndarray, np.ndarray], max_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(max_steps):
            deviations = points - estimate[0]
            distances = (
                deviations @ np.linalg.inv(estimate[1] + floor) * deviations
            ).sum(axis=1)
            previous = estimate
            estimate = moments(
                points[np.sort(np.argpartition(distances, n_support - 1)[:n_support])]
            )
            if np.array_equal(previous[0], estimate[0]):
                break
        return estimate

    starts = [
        moments(points[rng.integers(len(points), size=DIMENSION + 1)])
        for _ in range(n_starts)
    ]
    candidates = sorted(
        (
            run_c_steps(start, 2)
            for start in [(np.median(points, axis=0), floor), *starts]
        ),
        key=log_det,
    )
    return min((run_c_steps(estimate, 100) for estimate in candidates[:3]), key=log_det)


def _build_profile(
    rows: pa.Table,
    centre: np.ndarray,
    covariance: np.ndarray,
    prev_log_det: float = math.inf,
) -> pa.Table:
    chol = np.linalg.cholesky(covariance)
    log_det = 2 * np.log(chol.diagonal()).sum()
    values = [
        rows["peers"][0].as_py(),
        centre,
        np.linalg.inv(chol)[TRIL_INDICES],
        log_det,
        prev_log_det - log_det > TOLERANCE,
    ]
    return pa.table(
        [[value] for value in values],
        ["peers", "centre", "whitening", "log_det", "moving"],
    )


def whitening_to_covariance(whitening: list[float]) -> np.ndarray:
    """Reconstruct the covariance matrix from a profile's ``whitening`` coefficients."""
    chol_inv = np.zeros((DIMENSION, DIMENSION))
    chol_inv[TRIL_INDICES] = whitening
    return np.linalg.inv(chol_inv.T @ chol_inv)


def _with_distance(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each vector to its peer group's profile and add its Mahalanobis ``squared_distance``."""
    terms = [[] for _ in STATISTICS]
    for index, (row, column) in enumerate(zip(*TRIL_INDICES)):
        terms[row].append(
            f"whitening[{index}] * ({list(STATISTICS)[column]} - centre[{column}])"
        )
    sum_of_squares = " + ".join(f"pow({' + '.join(row)}, 2)" for row in terms)
    return join_group_values(vectors, profiles, ["peers"]).selectExpr(
        "*", f"{sum_of_squares} AS squared_distance"
    )


def _refit_profiles(
    scored: DataFrame, floor: np.ndarray, fraction: float, correction: float = 1.0
) -> DataFrame:
    """Refit each profile on the nearest ``fraction`` of its group, weighting the boundary bin proportionally."""
    names = list(STATISTICS)
    products = [
        *names,
        *(f"{names[row]} * {names[column]}" for row, column in zip(*TRIL_INDICES)),
    ]
    sums = f"array({', '.join(f'sum({product})' for product in products)})"
    binned = scored.selectExpr(
        "*", f"floor({BANDS_PER_OCTAVE} * log2(squared_distance + 0.01)) AS band"
    )
    moments = aggregate_by(
        binned,
        ["peers", "band"],
        {"size": "count(1)", "sums": sums, "log_det": "max(log_det)"},
    )

    def fit(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("band")
        sizes = bins["size"].to_numpy()
        n_support = math.ceil(fraction * sizes.sum())
        weights = ((n_support - np.cumsum(sizes)) / sizes + 1).clip(0, 1)
        means = weights @ np.stack(bins["sums"].to_numpy()) / n_support
        centre = means[:DIMENSION]
        second_moment = np.zeros((DIMENSION, DIMENSION))
        second_moment[TRIL_INDICES] = second_moment.T[TRIL_INDICES] = means[DIMENSION:]
        return _build_profile(
            bins,
            centre,
            correction * (second_moment - np.outer(centre, centre)) + floor,
            bins["log_det"][0].as_py(),
        )

    return moments.groupBy("peers").applyInArrow(fit, PROFILE_SCHEMA)


def fit_robust_profiles(
    vectors: DataFrame, floor: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit the reweighted MCD estimate for each value of ``peers``.

    ``vectors`` has a ``doc_id`` and the ``STATISTICS`` columns. A profile holds the ``centre`` and, as ``whitening``,
    the lower triangle of the inverse Cholesky factor of the covariance plus ``floor``. C-steps run until no determinant
    decreases. Convergence is guaranteed because the floor bounds the determinants from below.
    """

    def fit_initial(sample: pa.Table) -> pa.Table:
        points = np.column_stack(
            sample.sort_by("draw").select(list(STATISTICS)).columns
        )
        centre, covariance = fit_fast_mcd(
            points, floor, math.ceil(rules.support * len(points)), rules.starts
        )
        return _build_profile(sample, centre, covariance + floor)

    sample = bounded_sample(
        vectors, ["peers"], f"doc_id, {', '.join(STATISTICS)}", rules.start_rows
    )
    initial = (
        sample.select("peers", "draw", *STATISTICS)
        .groupBy("peers")
        .applyInArrow(fit_initial, PROFILE_SCHEMA)
    )
    profiles = stage(initial, "profiles")
    while profiles.filter("moving").count():
        refitted = _refit_profiles(
            _with_distance(vectors, profiles.filter("moving")), floor, rules.support
        )
        profiles = stage(refitted.union(profiles.filter("NOT moving")), "profiles")
    threshold = consistency_factor(rules.support) * chi_square_quantile(
        0.975, DIMENSION
    )
    inliers = _with_distance(vectors, profiles).filter(
        f"squared_distance <= {literal(threshold)}"
    )
    return stage(
        _refit_profiles(inliers, floor, 1.0, consistency_factor(0.975)).drop("moving"),
        "profiles",
    )


def _blend_profiles(hierarchy: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one profile per ``own`` group, blending its hierarchy by group size in ``level`` order, coarsest first."""

    def blend(levels: pa.Table) -> pa.Table:
        root, *sublevels = levels.sort_by("level").to_pylist()
        centre = np.array(root["centre"])
        covariance = whitening_to_covariance(root["whitening"])
        for level in sublevels:
            weight = level["size"] ** 2 / (level["size"] ** 2 + rules.trusted_peers**2)
            centre += weight * (level["centre"] - centre)
            covariance += weight * (
                whitening_to_covariance(level["whitening"]) - covariance
            )
        return _build_profile(pa.table({"peers": levels["own"]}), centre, covariance)

    return hierarchy.groupBy("own").applyInArrow(blend, PROFILE_SCHEMA)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute statistics on each full ``text`` and score it against documents of the same ``lang`` and ``source``.

    Returns one row per row of ``docs``: ``doc_id``, the ``measures.COUNTS`` columns, ``base_failed``, the peer group
    key ``peers``, the Mahalanobis ``distance`` from that group, and ``kept``. Other columns are ignored.

    Null and empty texts have no words and fail the base rules. Rows that fail them are never kept, have a null distance
    and are excluded from fitting. A null language or source is treated as a regular value, and duplicate rows are all
    counted. Rows tied at the boundary of the support get equal fractional weights. Empty input gives empty output.
    """
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    counts = docs.select("doc_id", "lang", "source", text_counts()).selectExpr(
        "*", f"{failed_expr} AS base_failed"
    )
    counts = stage(counts, "text-counts")
    feature_exprs = [
        f"{formula} AS {name}" for name, (formula, _) in STATISTICS.items()
    ]
    vectors = counts.filter("NOT base_failed").selectExpr("*", *feature_exprs)

    group_key, lang_key = (
        f"to_json(struct({cols}), map('ignoreNullFields', 'false'))"
        for cols in ("lang, source", "lang")
    )
    levels_expr = (
        f"posexplode(array('{{}}', {lang_key}, {group_key})) AS (level, peers)"
    )
    members = stage(
        vectors.selectExpr("doc_id", *STATISTICS, levels_expr).drop("level"),
        "statistic-vectors",
    )
    estimates = fit_robust_profiles(members, variance_floor(vectors), rules)
    estimates_with_size = estimates.join(
        aggregate_by(members, ["peers"], {"size": "count(1)"}), "peers"
    )
    hierarchy = (
        vectors.select("lang", "source")
        .distinct()
        .selectExpr(f"{group_key} AS own", levels_expr)
    )
    profiles = stage(
        _blend_profiles(
            join_group_values(hierarchy, estimates_with_size, ["peers"]), rules
        ),
        "profiles",
    )

    threshold = literal(chi_square_quantile(1 - rules.rarity, DIMENSION))
    output_cols = ["doc_id", *COUNTS, "base_failed"]
    scored = _with_distance(
        vectors.selectExpr("*", f"{group_key} AS peers"), profiles
    ).selectExpr(
        *output_cols,
        "peers",
        "sqrt(squared_distance) AS distance",
        f"squared_distance <= {threshold} AS kept",
    )
    failures = counts.filter("base_failed").selectExpr(*output_cols, "false AS kept")
    return scored.unionByName(failures, allowMissingColumns=True)
