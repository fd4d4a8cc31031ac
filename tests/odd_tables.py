"""Builders for a small edge-case dataset. All prices, news articles and corrupt values are synthetic."""

import datetime
import json

import numpy as np
import pyarrow.parquet as pq

from tapewise.functions.labels import ALL_LABELS, SENTIMENT_LABELS
from tapewise.sources.logs import SCHEMAS
from tests.helpers import arrow_table, day, random_walk

NAN, INF = float("nan"), float("inf")
DAYS = 270
SPECIAL_CHAR_SYMBOL = ' É,"x"'
SENTIMENT_WORDS = ("dire", "weak", "flat", "solid", "roaring")


def timestamp_on_day(day_index):
    return datetime.datetime.combine(day(day_index), datetime.time(21))


def pick(rng, *values):
    return values[rng.integers(len(values))]


def maybe_edge_case(rng, default, *edge_cases):
    return pick(rng, *edge_cases) if rng.random() < 0.08 else default


def history(rng, days):
    """Generate daily bars as [date, open, high, low, close, volume] lists."""
    bars = []
    for day_index, close in zip(days, random_walk(len(days), seed=rng.integers(1000))):
        open_offset, high_offset, low_offset = rng.random(3).round(2).tolist()
        volume = float(rng.integers(1000, 9000))
        bars.append(
            [
                day(day_index),
                close + open_offset - 0.5,
                close + high_offset + 0.5,
                close - low_offset - 0.5,
                close,
                volume,
            ]
        )
    return bars


def daily_bars(rng):
    lengths = {
        "TECHS": DAYS,
        "HALT": DAYS,
        SPECIAL_CHAR_SYMBOL: DAYS,
        "bench": 60,
        "": 40,
        "UP": 30,
        "TINY": 11,
        "ONE": 1,
    }
    histories = {
        symbol: history(rng, range(length)) for symbol, length in lengths.items()
    }
    histories["BENCH"] = history(rng, [n for n in range(DAYS) if n not in (50, 230)])
    histories["SMALL"] = history(rng, [n for n in range(DAYS) if n != 80])
    for bar in histories["HALT"][190:230]:
        bar[1:] = [97.3] * 4 + [0.0]
    for i, bar in enumerate(histories["UP"]):
        bar[4] = 10.0 + i**1.5
    corrupt_bars = histories[SPECIAL_CHAR_SYMBOL]
    (
        corrupt_bars[30][4],
        corrupt_bars[60][4],
        corrupt_bars[90][5],
        corrupt_bars[240][2],
    ) = (0.0, -3.0, -500.0, 1.0)
    rows = [(symbol, *bar) for symbol, bars in histories.items() for bar in bars]
    rows += [
        ("BENCH", *bar[:4], bar[4] + revision / 100, bar[5])
        for revision in range(9)
        for bar in histories["BENCH"][::3]
    ]
    rows += [
        (symbol, day(20), 1.0, 1.0, 1.0, invalid_close, 1.0)
        for symbol in ("TECHS", "NEVER")
        for invalid_close in (None, NAN, -INF)
    ]
    rows += [("TECHS", None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    log_rows = [
        (3 * i - 100, *row, timestamp_on_day(rng.integers(DAYS)))
        for i, row in enumerate(rows)
    ]
    return log_rows + log_rows[::50]


def price_files(rng):
    def make_csv_lines(days):
        return [",".join(map(str, bar)) for bar in history(rng, days)]

    flat_header = ["Date,Open,High,Low,Close,Volume"]
    multiline_header = ["Price,Open,High,Low,Adj Close,Volume", "Ticker", "Date"]
    files = {
        "TECHS_historical.csv": "\n".join(
            flat_header
            + make_csv_lines(range(240, 300))
            + make_csv_lines([250])
            + ["2024-13-01,1,1,1,1,1", ","]
        ),
        "NEW_historical.csv": chr(0xFEFF)
        + "\r\n\r\n".join(multiline_header + make_csv_lines(range(70))[::-1]),
        "SHORT_historical.csv": "\n".join(
            [
                *flat_header,
                " 2024-01-01 , 1e1 ,+2.,.5,-3, 0 ,extra",
                "2024-01-01,1,1,1,inf,1",
            ]
        ),
        "CUT_historical.csv": multiline_header[0],
        "LOWER_historical.csv": "date,Open,High,Low,Close\n1,2,3,4,5",
        "EMPTY_historical.csv": "",
        "notes.txt": "\n".join(flat_header + make_csv_lines([0])),
    }
    return [
        (name, timestamp_on_day(i), text)
        for i, (name, text) in enumerate(files.items())
    ]


def context_closes(rng):
    calendars = {
        "^FEAR": range(-9, DAYS),
        "BONDS": range(DAYS + 9),
        "METAL": range(3, DAYS),
        "OTHER": range(20),
    }
    rows = [
        (symbol, bar[0], bar[4])
        for symbol, days in calendars.items()
        for bar in history(rng, days)
    ]
    del rows[100]
    rows += [
        ("BONDS", day(120), 0.0),
        ("BONDS", day(140), NAN),
        ("METAL", day(140), None),
        ("METAL", None, 1.0),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def encoder_vocab(rng):
    return [
        (token, rng.normal(size=16).tolist())
        for token in (*SENTIMENT_WORDS, "title", "trade", "7")
    ]


def random_article(rng):
    """Return a random (title, date, summary, category, overall score, overall label, symbol score, symbol label)."""
    sentiment_index = rng.integers(5)
    words = [
        maybe_edge_case(rng, SENTIMENT_WORDS[sentiment_index], *SENTIMENT_WORDS)
        for _ in range(3)
    ]
    words.append(pick(rng, *SENTIMENT_WORDS, "Trade", "7"))
    label = SENTIMENT_LABELS[sentiment_index]
    score = (int(sentiment_index) - 2) / 4
    return (
        maybe_edge_case(
            rng, " ".join(words[:2]), None, "", "ROARING", 'Say "é",\nagain'
        ),
        maybe_edge_case(rng, day(rng.integers(-5, 70)), None),
        maybe_edge_case(rng, "-".join(words), None, "", "filler " * 250 + "dire " * 50),
        pick(rng, "Markets", "", None),
        maybe_edge_case(rng, score, None, INF),
        maybe_edge_case(rng, label, None),
        maybe_edge_case(rng, score, None, NAN),
        maybe_edge_case(
            rng,
            label,
            None,
            "",
            " ",
            f"\t{label}\r\n",
            "Mixed",
            "bullish",
            str(rng.random()),
        ),
    )


def news_articles(rng):
    rows = [
        (
            pick(rng, "BENCH", "BENCH", "TECHS", SPECIAL_CHAR_SYMBOL, "NO BARS"),
            *random_article(rng),
        )
        for _ in range(400)
    ]
    rows += [(*row[:3], *random_article(rng)[2:]) for row in rows[::9]]
    return [
        (2 * i, *row, timestamp_on_day(rng.integers(DAYS)))
        for i, row in enumerate(rows)
    ]


def news_payloads(rng):
    def make_feed_item():
        title, date, summary, category, overall_score, overall_label, score, label = (
            random_article(rng)
        )
        ticker_sentiment = {
            "ticker_sentiment_score": pick(rng, str(score), 0.25, "n/a"),
            "ticker_sentiment_label": label,
        }
        return {
            "title": title,
            "time_published": f"{date:%Y%m%d}T235959" if date else "yesterday",
            "summary": summary,
            "category_within_source": category,
            "overall_sentiment_score": str(overall_score),
            "overall_sentiment_label": overall_label,
            "ticker_sentiment": [
                {"ticker": pick(rng, "BENCH", "bench", "TECHS"), **ticker_sentiment},
                {"ticker": "BENCH"},
            ],
        }

    feeds = [
        json.dumps(
            {"feed": [make_feed_item() for _ in range(15)]}, indent=pick(rng, None, 1)
        )
        for _ in range(6)
    ]
    payloads = [
        *feeds,
        feeds[0],
        feeds[1][:-9],
        None,
        "<html>",
        '{"notice": "none"}',
        '{"feed": []}',
    ]
    rows = [
        (5 * n - 5, "TECHS" if n == 3 else "BENCH", timestamp_on_day(-n), payload)
        for n, payload in enumerate(payloads)
    ]
    return rows + rows[:2]


def token_states(rng):
    def make_hidden_state():
        return maybe_edge_case(
            rng, rng.normal(size=8).tolist(), None, [1.0], [NAN] * 8, [None] * 8
        )

    sizes = rng.integers(12, size=(20, 2)).tolist()
    return [
        (
            news_id,
            [make_hidden_state() for _ in range(n_states)],
            [pick(rng, 1, 1, 0, 2, None) for _ in range(mask_length)],
        )
        for news_id, (n_states, mask_length) in enumerate([*sizes, (0, 0)])
    ]


def direction_scores(rng):
    rows = [
        ("ONE", "linear", day(0), 1, 1, 1.0),
        ("DOWNS", "forest", day(0), 0, 1, 0.0),
    ]
    rows.append(("OTHER", "Linear", day(0), 0, 0, 0.5))
    for i in range(2400):
        symbol = (
            "BENCH" if i < 1600 else pick(rng, "BENCH", "TECHS", SPECIAL_CHAR_SYMBOL)
        )
        model = (
            "linear"
            if i < 1600
            else pick(rng, "baseline", "linear", "forest", "boosted")
        )
        score = 0.0 if model == "baseline" else round(rng.random(), pick(rng, 1, 6))
        actual = int(rng.random() < 0.25 + score / 2)
        predicted = int(score > 0.5)
        classes = maybe_edge_case(rng, actual, None, 2), maybe_edge_case(
            rng, predicted, None
        )
        rows.append(
            (
                symbol,
                model,
                day(rng.integers(-20, 50)),
                *classes,
                maybe_edge_case(rng, score, None, NAN, -1.0),
            )
        )
    return [
        (i, *row, timestamp_on_day(rng.integers(DAYS))) for i, row in enumerate(rows)
    ]


def class_predictions(rng):
    rows = [
        (9, "trees", "subtrain", "Neutral", "Neutral"),
        (10, "trees", "test", None, "Neutral"),
    ]
    for _ in range(300):
        split = pick(rng, "subtrain", "validation", "test", "test", "holdout")
        labels = [
            maybe_edge_case(rng, pick(rng, *ALL_LABELS), None, "", "Mixed", " Neutral")
            for _ in range(2)
        ]
        rows.append(
            (pick(rng, -1, 1, 1, 2), pick(rng, "trees", "linear"), split, *labels)
        )
    return [(i, *row) for i, row in enumerate(rows)]


BUILDERS = (
    daily_bars,
    price_files,
    context_closes,
    encoder_vocab,
    news_articles,
    news_payloads,
    token_states,
    direction_scores,
    class_predictions,
)


def write_edge_case_tables(folder):
    for seed, builder in enumerate(BUILDERS):
        rng = np.random.default_rng(seed)
        table = arrow_table(builder(rng), SCHEMAS[builder.__name__])
        pq.write_table(
            table.take(rng.permutation(len(table))),
            f"{folder}/{builder.__name__}.parquet",
        )
