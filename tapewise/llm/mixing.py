"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is its source's
cumulative size divided by the source's target. Serving all queues in order of finish time keeps the sources in
proportion throughout, so the mix can be truncated at the budget, and any prefix of it is also a fair mix. A queue ends
with the document that reaches its target, so every source is within one of its own documents of that target.

Both running totals are computed in parallel over ranges of the sort order, so neither a skewed source nor the global
ordering goes through a single task. Sources stay in DataFrames, so there is no limit on their number.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tapewise.functions.sql import literal, quoted, aggregate_by
from tapewise.llm.texts import WORD_PATTERN
from tapewise.operators.ordering import join_group_values, running_totals, with_position
from tapewise.sources.tables import stage

WORD_COUNT = f"regexp_count(text, {literal(WORD_PATTERN)})"

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source."""
    cases = " ".join(
        f"WHEN source <=> {literal(name)} THEN {literal(float(value))}"
        for name, value in weights.items()
    )
    weight_expr = (
        f"CASE WHEN false THEN NULL {cases} ELSE {literal(float(default))} END"
    )
    return lambda sources: sources.selectExpr("*", f"{weight_expr} AS weight")


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights by cycling through ``pattern``, with sources sorted by name in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(
            sources.selectExpr("*", "source IS NULL AS unnamed"),
            [],
            ["unnamed", "source"],
        )
        weight_expr = f"{literal(list(map(float, pattern)))}[int(pmod(position - 1, {len(pattern)}))]"
        return ranked.selectExpr(*sources.columns, f"{weight_expr} AS weight")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters. A budget of ``budget_share`` times the corpus size is split across sources by ``weights``.

    No source is read more than ``max_epochs`` times, and any shortfall is redistributed to the others. ``size`` is the
    SQL expression for a document's size, such as the name of a token count column.
    """

    weights: WeightFunction
    budget_share: float = 1.0
    max_epochs: int = 1
    size: str = WORD_COUNT
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget cannot be negative, and there is at least one epoch."
            )

    @property
    def lot(self) -> str:
        """SQL expression for the seeded hash that randomises document order and distinguishes rows sharing an id."""
        return f"xxhash64({self.seed}, doc_id, source, source IS NULL, text)"


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``weight`` and ``target``, given its ``source_size``.

    Uses water-filling: targets are ``min(cap, level * weight)`` at the level where they sum to the budget. Sources
    reach their caps in order of ``cap / weight``. Each source gives a candidate level by assuming that exactly the
    sources before it are capped. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    weighted = config.weights(sources).selectExpr(
        "source",
        "source_size",
        "if(weight > 0 AND weight < double('inf'), double(weight), 0) AS weight",
        f"{config.max_epochs} * source_size AS cap",
    )
    weighted = stage(
        join_group_values(
            weighted, sources.selectExpr("sum(source_size) AS corpus_size"), []
        ),
        "sources",
    )
    active_sources = weighted.filter("weight > 0").selectExpr(
        "*", "cap / weight AS full_at"
    )
    totals = running_totals(
        active_sources, [], ["full_at", "source"], {"caps": "cap", "weights": "weight"}
    )
    remaining_budget = (
        f"{literal(float(config.budget_share))} * corpus_size - (caps_through - cap)"
    )
    level = totals.selectExpr(
        f"max(({remaining_budget}) / greatest(weights_total - weights_through + weight, weight)) AS level"
    )
    target = "if(weight > 0, least(double(cap), level * weight), 0)"
    return join_group_values(weighted, level, []).selectExpr(
        "source", "source_size", "weight", f"{target} AS target"
    )


def _entries(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document, with its count in ``rows`` and its source's size, weight and target."""
    sized = docs.selectExpr(
        "doc_id",
        f"{config.lot} AS lot",
        "source",
        f"greatest(bigint({config.size}), 0) AS size",
    )
    entries = stage(
        aggregate_by(
            sized,
            ["doc_id", "lot", "source"],
            {"size": "max(size)", "rows": "count(1)"},
        ),
        "sizes",
    )
    targets = compute_source_targets(
        aggregate_by(entries, ["source"], {"source_size": "sum(size * rows)"}), config
    )
    return stage(join_group_values(entries, targets, ["source"]), "queue")


def _build_schedule(entries: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per scheduled entry and ``epoch``, with its start ``position`` in units of document size."""
    queued = entries.filter("target > 0 AND size > 0").selectExpr(
        "*",
        f"explode(sequence(0, least(int(target / source_size), {config.max_epochs - 1}))) AS epoch",
    )
    queued = queued.selectExpr("*", "xxhash64(epoch, lot) AS place")
    finish_times = running_totals(
        queued, ["source"], ["epoch", "place", "doc_id"], {"cost": "size * rows"}
    )
    finish_times = finish_times.filter("cost_through - cost < target").selectExpr(
        "doc_id", "lot", "epoch", "cost", "cost_through / target AS finish"
    )
    scheduled = running_totals(
        stage(finish_times, "finish-times"),
        [],
        ["finish", "lot", "doc_id"],
        {"spent": "cost"},
    )
    budget = (
        entries.select("source", "target")
        .distinct()
        .selectExpr("round(sum(target), 3) AS budget")
    )
    within_budget = join_group_values(scheduled, budget, []).filter(
        "spent_through - cost / 2 <= budget"
    )
    return within_budget.selectExpr(
        "doc_id", "lot", "epoch", "spent_through - cost AS position"
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each document is sampled, based on its ``doc_id``, ``source`` and full ``text``.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``,
    ``taken`` (the sampled size, including repeats) and ``positions`` (its start offsets in the mix).
    The result is deterministic regardless of partitioning.

    The null source is treated like any other. Null and empty texts have size 0 and are never sampled, nor are
    sources without a positive weight. Duplicate rows all count and are sampled together, and ties in finish time are
    broken by a hash. Other columns are ignored. Empty input gives empty output.
    """
    entries = _entries(docs, config)
    positions = aggregate_by(
        _build_schedule(entries, config),
        ["doc_id", "lot"],
        {"positions": "sort_array(collect_list(position))"},
    )
    planned = join_group_values(entries, positions, ["doc_id", "lot"], "left")
    return planned.selectExpr("*", "explode(sequence(1, rows))").selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "size * nvl(array_size(positions), 0) AS taken",
        "nvl(positions, array()) AS positions",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` samples it. Sort by ``mix_position`` for the mix order.

    Adds ``mix_epoch`` and ``mix_position``, replacing any input columns with those names.
    """
    other_columns = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in ("mix_epoch", "mix_position")
    ]
    keyed = docs.select(
        "doc_id", expr(f"{config.lot} AS lot"), struct(*other_columns).alias("row")
    )
    scheduled = join_group_values(
        keyed, _build_schedule(_entries(docs, config), config), ["doc_id", "lot"]
    )
    return scheduled.selectExpr(
        "row.*", "epoch AS mix_epoch", "position AS mix_position"
    )
