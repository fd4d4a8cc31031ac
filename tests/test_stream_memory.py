"""Bar streams buffer each bar only once and keep task size bounded as input grows. All bars are synthetic."""

import re

import pyarrow.parquet as pq

from tapewise.sources.logs import SCHEMAS, stream_log
from tapewise.streaming.bars import IndicatorBoard
from tapewise.streaming.bucketed_table import BucketedTable
from tapewise.streaming.job import replay_log
from tests.helpers import (
    arrow_table,
    day,
    make_df,
    get_physical_plan,
    random_walk,
    collect_sorted_rows,
)


def bars(num_symbols, day_offsets):
    closes = random_walk(max(day_offsets) + 1)
    return [
        (
            n * num_symbols + i,
            f"S{i}",
            day(n),
            closes[n],
            closes[n] + 1,
            closes[n] - 1,
            closes[n],
            10.0,
            None,
        )
        for n in day_offsets
        for i in range(num_symbols)
    ]


def capture_merge_plans(monkeypatch, table):
    """Return a list that collects the physical plan of each DataFrame subsequently merged into ``table``."""
    plans = []

    def spy_merge(target, changes, present="true", original_merge=BucketedTable.merge):
        if target.path == table.path:
            plans.append(get_physical_plan(changes))
        return original_merge(target, changes, present)

    monkeypatch.setattr(BucketedTable, "merge", spy_merge)
    return plans


def shuffle_partition_count(plan):
    return int(re.search(r"Exchange hashpartitioning\(symbol[^)]*, (\d+)\)", plan)[1])


def test_indicator_board_sorts_bars_once_before_state_join(
    session, output, monkeypatch
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = IndicatorBoard(session, output, buckets=2)
    job.apply(make_df(session, bars(3, range(40)), SCHEMAS["daily_bars"]))
    plans = capture_merge_plans(monkeypatch, job.table)
    job.apply(make_df(session, bars(3, range(40, 50)), SCHEMAS["daily_bars"]))
    post_shuffle_plan = plans[0].partition("Exchange hashpartitioning")[0]
    assert re.findall(r"(Sort|Join|HashAggregate)\b", post_shuffle_plan) == [
        "Join",
        "Sort",
    ]
    assert (
        collect_sorted_rows(job.read().select("trade_date", "bar_count"))
        == [(day(49), 50)] * 3
    )


def test_shuffle_partitions_scale_with_input_size(
    session, tmp_path, output, monkeypatch
):
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr("tapewise.session.TASK_BYTES", 2**11)
    monkeypatch.setattr("tapewise.streaming.bucketed_table.TASK_ROWS", 500)
    (landing := tmp_path / "landing").mkdir()
    pq.write_table(
        arrow_table(bars(10, range(300)), SCHEMAS["daily_bars"]),
        landing / "bars.parquet",
    )
    job = IndicatorBoard(session, output, buckets=1)
    bar_plans = capture_merge_plans(monkeypatch, job.bars)
    state_plans = capture_merge_plans(monkeypatch, job.table)
    assert job.catch_up(stream_log(session, str(landing), "daily_bars")).count() == 10
    assert (
        shuffle_partition_count(bar_plans[0])
        >= (landing / "bars.parquet").stat().st_size / 2**11
        > 2
    )
    assert shuffle_partition_count(state_plans[0]) == 3000 / 500
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"


def test_replayed_file_is_split_across_partitions(session, tmp_path, monkeypatch):
    monkeypatch.setattr("tapewise.session.TASK_BYTES", 2**13)
    monkeypatch.setattr("tapewise.streaming.job.TASK_BYTES", 2**13)
    pq.write_table(
        arrow_table(bars(10, range(300)), SCHEMAS["daily_bars"]),
        tmp_path / "daily_bars.parquet",
    )
    stream = replay_log(session, str(tmp_path), "daily_bars", batches=1)
    partition_ids = []
    partition_id_df = stream.selectExpr("spark_partition_id()")
    writer = partition_id_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_ids.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert len(partition_ids) == 3000 and len(set(partition_ids)) > 1


def test_read_from_resolves_same_versions_as_full_read(session, output):
    table = BucketedTable(
        session, output, ["symbol", "trade_date", "kind"], ["row_id"], buckets=1
    )
    schema = "symbol STRING, trade_date DATE, kind STRING, row_id INT, value INT"
    inserts = [
        (None, 1, 1),
        ("kept", 9, 1),
        ("removed", 1, 1),
        ("copied", 1, 1),
        ("unranked", None, 1),
        ("ranked", 1, 1),
    ]
    updates = [
        (None, 2, 2),
        ("kept", 2, 2),
        ("removed", 2, None),
        ("copied", 1, 1),
        ("ranked", None, 2),
    ]
    for rows in (inserts, updates):
        table.merge(
            make_df(session, [("A", day(0), *row) for row in rows], schema),
            present="value IS NOT NULL",
        )
    current_df = table.read_from(
        make_df(session, [("A", day(0))], "symbol STRING, _from DATE")
    )
    assert collect_sorted_rows(current_df) == collect_sorted_rows(table.read())
    assert dict(collect_sorted_rows(current_df.select("kind", "value"))) == {
        None: 2,
        "kept": 1,
        "copied": 1,
        "ranked": 1,
    }
