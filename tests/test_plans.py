"""Physical plan properties that determine how the jobs scale."""

import re

from tapewise.operators.cleaning import clean_bars, filter_universe
from tapewise.operators.curves import threshold_table
from tapewise.operators.profiling import histogram
from tapewise.plans import features
from tapewise.queries import datasets, evaluation, indicators, inputs, news
from tapewise.sources.logs import read_log
from tests.helpers import day, get_physical_plan


def shuffle_keys(df):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
        )
    ]


def test_basic_features_deduplicate_before_single_shuffle_by_symbol(session, odd_dir):
    dataset = inputs.basic_rows(session, odd_dir)
    assert shuffle_keys(dataset) == ["symbol", "symbol, trade_date"]
    plan = get_physical_plan(dataset)
    assert re.search(r"HashAggregate.*partial_max_by", plan)
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_technical_features_use_one_python_aggregate_and_share_windows(
    session, odd_dir
):
    dataset = features.technical_dataset(inputs.bars(session, odd_dir))
    plan = get_physical_plan(dataset)
    assert shuffle_keys(dataset).count("symbol") == 1 and plan.count("FileScan") == 2
    assert plan.count("ArrowAggregatePython") == 1
    assert len(re.findall(r"\bWindow \[", plan)) == 4
    assert "EqualTo(symbol,BENCH)" in plan


def test_trainability_check_cleans_bars_once_and_prunes_symbol_scan(session, odd_dir):
    trainability_df = datasets.trainability_check(session, odd_dir)
    assert shuffle_keys(trainability_df) == ["symbol", "symbol", "symbol, trade_date"]
    assert get_physical_plan(trainability_df).count("FileScan") == 2
    assert "ReadSchema: struct<symbol:string>" in get_physical_plan(trainability_df)


def test_context_dataset_uses_only_broadcast_joins(session, odd_dir):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        features.context_dataset(
            inputs.bars(session, odd_dir), inputs.context_closes(session, odd_dir)
        )
    )
    assert set(re.findall(r"\w+Join\b|CartesianProduct", plan)) == {"BroadcastHashJoin"}


def test_scans_prune_unused_columns(session, odd_dir):
    assert "summary" not in get_physical_plan(news.daily_sentiment(session, odd_dir))
    assert "logged_at" not in get_physical_plan(evaluation.roc_points(session, odd_dir))
    assert "max_by(open_price" not in get_physical_plan(
        indicators.rsi_indicator(session, odd_dir)
    )


def test_symbol_and_date_filters_are_pushed_down(session, odd_dir):
    bars = filter_universe(
        clean_bars(read_log(session, odd_dir, "daily_bars")), ["A", "B"], day(0), day(9)
    )
    pushed_filters = re.search(r"PushedFilters: \[.*", get_physical_plan(bars)).group()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(symbol",
            "GreaterThanOrEqual(trade_date",
            "LessThan(trade_date",
        )
    )


def test_threshold_table_spreads_skewed_group_across_tasks(session):
    model_expr = "if(id < 3000, 'hot', string(id DIV 9)) AS model"
    scored = session.range(9000).selectExpr(
        model_expr, "int(id & 1) AS actual", "sqrt(id) AS score"
    )
    thresholds = threshold_table(scored, ["model"])
    assert set(shuffle_keys(thresholds)) == {"model, _range"}
    assert "Range (" not in get_physical_plan(
        thresholds
    ), "the scores are counted again instead of read back"
    assert "_boundaries" not in get_physical_plan(
        thresholds
    ), "the boundaries are copied into every row"


def test_each_news_payload_is_parsed_once(session, odd_dir):
    assert (
        get_physical_plan(news.news_feed_flatten(session, odd_dir)).count("parseJson")
        == 1
    )


def test_histogram_uses_skew_join_when_broadcast_is_disabled(session):
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(rand(1) < 0.5, 'hot', string(id DIV 10)) symbol", "rand(2) x"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in skew_join_conf.items():
        session.conf.set(name, value)
    counts = histogram(df, "x", 2)
    assert sum(row.row_count for row in counts.collect()) == 60_000
    assert "skew=true" in get_physical_plan(counts)
