"""Streaming jobs converge to the batch result regardless of arrival order or restarts."""

import json
import re

import numpy as np
import pytest

from tapewise.models.logistic import LogisticRegression
from tapewise.operators.cleaning import clean_bars, drop_incomplete
from tapewise.operators.ordering import number_days
from tapewise.plans.features import (
    BASIC_FEATURES,
    basic_dataset,
    basic_features,
    technical_table,
)
from tapewise.session import shared_folder
from tapewise.sources.folders import Folder
from tapewise.sources.logs import SCHEMAS
from tapewise.sources.price_files import stream_price_folder
from tapewise.sources.tables import publish
from tapewise.streaming.bars import (
    FeatureStream,
    IndicatorBoard,
    PriceFileStream,
    SignalStream,
)
from tapewise.streaming.bucketed_table import BucketedTable
from tapewise.streaming.monitor import STATE_PARTITIONS, ModelMonitor
from tapewise.streaming.news import DailySentimentStream, NewsStream
from tests.helpers import (
    assert_same_table,
    day,
    capture_scanned_files,
    make_df,
    get_physical_plan,
    random_walk,
    collect_sorted_rows,
)
from tests.landing import LandingFolder

CLOSES = random_walk(60)


def make_bar(symbol, offset, close=None, row_id=None):
    close = CLOSES[offset] if close is None else close
    return (
        row_id or 100 + offset,
        symbol,
        day(offset),
        close,
        close + 1,
        close - 2,
        close,
        10.0 + offset,
        None,
    )


# GOOD arrives in order, LATE gets a late-arriving bar and a stale duplicate, ZERO has a close corrected to zero,
# and NEW first appears in the second batch.
BAR_BATCHES = [
    [
        make_bar(symbol, n)
        for symbol in ("GOOD", "LATE", "ZERO")
        for n in range(50)
        if (symbol, n) != ("LATE", 20)
    ],
    [
        make_bar("GOOD", 50),
        make_bar("GOOD", 51, 0.0),
        make_bar("LATE", 20),
        make_bar("ZERO", 45, 0.0, 999),
    ]
    + [make_bar("NEW", n) for n in range(9)],
    [
        make_bar("GOOD", 52),
        make_bar("LATE", 30, 1.0, 1),
        make_bar("LATE", 31, float("nan"), 999),
        make_bar("NEW", 9),
        make_bar("NEW", 10),
    ],
    [
        *(
            make_bar(symbol, n)
            for symbol in ("GOOD", "LATE", "ZERO")
            for n in range(53, 60)
        ),
        make_bar("NEW", 11),
    ],
]

# GAP has a long date gap. A bar just after it is corrected once the gap is outside the window of recent bars.
GAP_DAYS = [[*range(12), *range(25, 40)], range(40, 55), range(55, 60), []]
BAR_BATCHES = [
    batch + [make_bar("GAP", n) for n in days]
    for batch, days in zip(BAR_BATCHES, GAP_DAYS)
]
BAR_BATCHES[3].append(make_bar("GAP", 28, 90.0, 999))


def add_erratic_symbols(batches):
    """Add symbols with random date gaps, out-of-order bars and corrections to ``batches`` in place."""
    rng = np.random.default_rng(0)
    for i in range(40):
        gap_start = rng.integers(50)
        out_of_order_rate = rng.choice([0, 0.02, 0.1])
        for n in sorted(
            set(range(60)) - set(range(gap_start, gap_start + rng.integers(15)))
        ):
            on_time_batch = max(0, (n - 30) // 8)
            batches[
                rng.integers(4) if rng.random() < out_of_order_rate else on_time_batch
            ].append(make_bar(f"R{i}", n))
            if rng.random() < out_of_order_rate:
                batches[rng.integers(4)].append(
                    make_bar(f"R{i}", n, float(rng.choice([0, 95])), 1000 + n)
                )


add_erratic_symbols(BAR_BATCHES)


@pytest.fixture(scope="module")
def final_bars(spark):
    return clean_bars(make_df(spark, sum(BAR_BATCHES, []), SCHEMAS["daily_bars"]))


def streamed_bars(spark, tmp_path, job):
    landing = LandingFolder(spark, tmp_path, "daily_bars")
    landing.deliver(job, BAR_BATCHES[0])
    landing.deliver_and_crash(job, BAR_BATCHES[1])
    landing.deliver(job, BAR_BATCHES[2])
    return landing.deliver(job, BAR_BATCHES[3])


def test_feature_stream_applies_updates_inserts_and_deletes(
    spark, tmp_path, output, final_bars
):
    actual = streamed_bars(spark, tmp_path, FeatureStream(spark, output))
    expected = drop_incomplete(basic_features(final_bars, unknown=None), BASIC_FEATURES)
    assert_same_table(actual.toArrow(), expected.select(*actual.columns).toArrow())


def test_indicator_board_resumes_from_state_and_recomputes_after_corrections(
    spark, tmp_path, output, final_bars
):
    actual = streamed_bars(spark, tmp_path, IndicatorBoard(spark, output))
    expected = number_days(technical_table(final_bars)).filter("days_left = 0")
    expected = expected.selectExpr("*", "bigint(day_number) AS bar_count")
    assert_same_table(actual.toArrow(), expected.select(*actual.columns).toArrow())


def test_signals_match_batch_predictions_with_out_of_order_bars(
    spark, tmp_path, output, final_bars
):
    dataset = basic_dataset(final_bars)
    models = publish(
        LogisticRegression().fit(dataset.filter("split = 'train'"), BASIC_FEATURES),
        f"{output}/models",
    )
    job = SignalStream(spark, output, f"{output}/models")
    landing = LandingFolder(spark, tmp_path, "daily_bars")
    landing.deliver(job, BAR_BATCHES[3] + BAR_BATCHES[0])
    signals = landing.deliver(job, BAR_BATCHES[2] + BAR_BATCHES[1])
    expected = LogisticRegression().score(
        models, dataset.filter("split = 'test'"), BASIC_FEATURES
    )
    assert_same_table(signals.toArrow(), expected.select(*signals.columns).toArrow())


@pytest.mark.parametrize(
    ("job_type", "rows_written"), [(FeatureStream, 14), (IndicatorBoard, 1)]
)
def test_small_batch_reads_one_bucket_and_writes_few_rows(
    spark, output, monkeypatch, job_type, rows_written
):
    job = job_type(spark, output)
    scanned_files = set()
    job.apply(make_df(spark, BAR_BATCHES[0], SCHEMAS["daily_bars"]))

    def spy_versions(table, buckets=None, original_versions=BucketedTable.versions):
        df = original_versions(table, buckets)
        scanned_files.update(path for path in df.inputFiles() if output in path)
        return df

    monkeypatch.setattr(BucketedTable, "versions", spy_versions)
    job.apply(
        make_df(
            spark,
            [make_bar("GOOD", 15, 90.0, 999), make_bar("GOOD", 50)],
            SCHEMAS["daily_bars"],
        )
    )
    assert not Folder(spark, shared_folder(spark)).names("tapewise/stream-needs*")
    assert len({path.split("/")[-2] for path in scanned_files}) == 1
    assert spark.read.parquet(f"{job.table.path}/v000002").count() == rows_written


def test_late_correction_scans_history_of_affected_symbol_only(
    session, output, monkeypatch
):
    job = IndicatorBoard(session, output)
    symbols = [f"S{i}" for i in range(250)]
    reads = []
    job.apply(
        make_df(
            session,
            [make_bar(symbol, n) for symbol in symbols for n in range(40)],
            SCHEMAS["daily_bars"],
        )
    )

    def spy_read_from(table, start_dates, original_read_from=BucketedTable.read_from):
        reads.append(original_read_from(table, start_dates))
        return reads[-1]

    monkeypatch.setattr(BucketedTable, "read_from", spy_read_from)
    batch = [
        *(make_bar(symbol, 40) for symbol in symbols),
        make_bar("S7", 3, 90.0, 999),
    ]
    job.apply(make_df(session, batch, SCHEMAS["daily_bars"]))
    scans = re.findall(
        r"FileScan.*\((\d+) paths\)\[[^\]]*/bars/v\d+/bucket.*PushedFilters: (.*)",
        get_physical_plan(reads[0]),
    )
    filters_by_path_count = {
        int(path_count): pushed_filters for path_count, pushed_filters in scans
    }
    assert filters_by_path_count.keys() == {2, 2 * job.bars.buckets}
    assert "EqualTo(symbol,S7)" in filters_by_path_count[2]
    assert (
        f"GreaterThanOrEqual(trade_date,{day(39)})"
        in filters_by_path_count[2 * job.bars.buckets]
    )


def test_many_symbols_with_different_start_dates_share_one_scan_and_shuffle(
    session, output
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = BucketedTable(session, output, ["symbol", "trade_date"], buckets=2)
    dates = [day(0), day(900), day(1000)]
    table.merge(
        make_df(
            session,
            [(f"S{n}", date) for n in range(630) for date in dates],
            "symbol STRING, trade_date DATE",
        )
    )
    start_dates = [(f"S{n}", dates[n % 3]) for n in range(630)]
    df = table.read_from(make_df(session, start_dates, "symbol STRING, _from DATE"))
    assert (
        get_physical_plan(df).count("FileScan"),
        get_physical_plan(df).count("Exchange hashpartitioning"),
    ) == (1, 1)
    assert set(collect_sorted_rows(df)) == {
        (symbol, date)
        for symbol, start in start_dates
        for date in dates
        if date >= start
    }


def test_only_frequently_updated_bucket_is_compacted(spark, output):
    table = BucketedTable(spark, output, ["symbol"], buckets=4, compact_after=2)
    table.merge(
        make_df(spark, [(f"S{i}", 0) for i in range(20)], "symbol STRING, value INT")
    )
    for value in (1, None):
        table.merge(
            make_df(spark, [("S0", value)], "symbol STRING, value INT"),
            present="value IS NOT NULL",
        )
    Folder(spark, output).make("v000009/bucket=0")
    assert sorted(folder.split("/")[-2] for folder in table.live_folders()) == [
        *["v000001"] * 3,
        "v000004",
    ]
    assert set(collect_sorted_rows(table.read())) == {
        (f"S{i}", 0) for i in range(1, 20)
    }
    with pytest.raises(ValueError, match="has 4 buckets"):
        BucketedTable(spark, output, ["symbol"]).read()


def test_stream_reports_zero_byte_files_as_rejected(spark, tmp_path, output):
    job = PriceFileStream(spark, output)
    folder = tmp_path / "landing"
    folder.mkdir()
    for symbol in ("A B", "CCC"):
        (folder / f"{symbol}_historical.csv").touch()
        assert job.catch_up(stream_price_folder(spark, str(folder))).count() == 0
    assert collect_sorted_rows(job.rejected.read()) == [
        (f"{symbol}_historical.csv", "empty", None) for symbol in ("A B", "CCC")
    ]


def test_price_files_are_ingested_incrementally(spark, tmp_path, output):
    job = PriceFileStream(spark, output)
    folder = tmp_path / "landing"
    folder.mkdir()
    for symbol in ("AAA", "BBB"):
        (folder / f"{symbol}_historical.csv").write_text(
            "Date,Open,High,Low,Close,Volume\n2024-01-01,1,2,3,4,5\n"
        )
        (folder / f"BAD{symbol}_historical.csv").write_text(
            "Date,Open,High,Low,Close\n"
        )
        bars = job.catch_up(stream_price_folder(spark, str(folder)))
    assert collect_sorted_rows(bars) == [
        (symbol, day(0), 1, 2, 3, 4, 5, f"{symbol}_historical.csv")
        for symbol in ("AAA", "BBB")
    ]
    assert (
        collect_sorted_rows(job.rejected.read().select("missing_columns"))
        == [("Volume",)] * 2
    )


def test_stale_payload_does_not_overwrite_newer_record(spark, tmp_path, output):
    def make_payload(fetch_id):
        return (
            fetch_id,
            "AAA",
            None,
            json.dumps(
                {"feed": [{"title": "T", "ticker_sentiment": [{"ticker": "AAA"}]}]}
            ),
        )

    job = NewsStream(spark, output)
    landing = LandingFolder(spark, tmp_path, "news_payloads")
    landing.deliver(job, [make_payload(5), make_payload(5), (6, "AAA", None, None)])
    assert collect_sorted_rows(
        landing.deliver(job, [make_payload(4)]).select(
            "title", "time_published", "fetch_id"
        )
    ) == [("T", None, 5)]


def test_rescored_article_replaces_or_retracts_previous_score(spark, tmp_path, output):
    def make_article(news_id, title, offset, score):
        return (
            news_id,
            "AAA",
            title,
            day(offset),
            None,
            None,
            None,
            None,
            score,
            "Neutral",
            None,
        )

    job = DailySentimentStream(spark, output)
    landing = LandingFolder(spark, tmp_path, "news_articles")
    landing.deliver(
        job,
        [
            make_article(2, None, 0, 0.25),
            make_article(3, "b", 0, 0.5),
            make_article(4, "c", 1, 0.5),
        ],
    )
    daily_df = landing.deliver_and_crash(
        job,
        [
            make_article(5, "", 0, 1.0),
            make_article(1, "b", 0, -1.0),
            make_article(6, "c", 1, None),
        ],
    )
    assert collect_sorted_rows(daily_df) == [("AAA", day(0), 2, 0.75)]

    landing.deliver(job, [make_article(7, "d", 40, 0.5), make_article(8, "e", 70, 0.5)])
    scanned_files = capture_scanned_files(
        spark,
        lambda: job.apply(
            make_df(spark, [make_article(9, "d", 40, None)], SCHEMAS[landing.table])
        ),
    )
    assert {path.split("/")[-2] for path in scanned_files if output in path} == {
        "month=2024-02"
    }
    assert collect_sorted_rows(job.read()) == [
        ("AAA", day(0), 2, 0.75),
        ("AAA", day(70), 1, 0.5),
    ]


def test_monitor_counts_late_rows_exactly_once_across_restart(spark, tmp_path, output):
    def make_prediction(offset, actual):
        return offset, "AAA", "m", day(offset), actual, 1, 0.5, None

    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    job = ModelMonitor(spark, output)
    landing = LandingFolder(spark, tmp_path, "direction_scores")
    landing.deliver(job, [make_prediction(0, 1), make_prediction(700, 1)])
    weekly_df = landing.deliver_and_crash(
        job, [make_prediction(6, 0), make_prediction(5, None)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
    assert (
        len(list(tmp_path.glob("output/checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS
    )
    assert collect_sorted_rows(weekly_df) == [
        ("m", day(0), 1, 1, 0, 0, 0.5, 1),
        ("m", day(700), 1, 0, 0, 0, 1, 1),
    ]


def test_signal_stream_computes_features_only_for_scored_bars_and_lookback(
    spark, output, final_bars, monkeypatch
):
    dataset = basic_dataset(final_bars.filter("symbol = 'LATE'"))
    input_row_counts = []
    models = publish(
        LogisticRegression().fit(dataset.filter("split = 'train'"), BASIC_FEATURES),
        f"{output}/models",
    )

    def spy_basic_features(bars, **kwargs):
        input_row_counts.append(bars.count())
        return basic_features(bars, **kwargs)

    monkeypatch.setattr("tapewise.streaming.bars.basic_features", spy_basic_features)
    job = SignalStream(spark, output, f"{output}/models")
    job.apply(make_df(spark, sum(BAR_BATCHES, []), SCHEMAS["daily_bars"]))
    expected = LogisticRegression().score(
        models, dataset.filter("split = 'test'"), BASIC_FEATURES
    )
    assert_same_table(
        job.read().toArrow(), expected.select(*job.read().columns).toArrow()
    )
    assert input_row_counts == [expected.count() + 10]
