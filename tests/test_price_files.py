"""Price file ingestion from an on-disk landing directory."""

import datetime

import pytest
from tapewise.sources.price_files import (
    audit_landing,
    audit_price_files,
    parse_price_files,
    read_bars,
    read_price_files,
    rejected_files,
    stream_price_folder,
)
from tapewise.sources.tables import load_table
from tapewise.streaming.bars import PriceFileStream
from tests.helpers import column, day, collect_sorted_rows

FLAT = "Date,Open,High,Low,Close,Volume\n"
SECOND_DAY = datetime.date(2024, 1, 2)

# All files, including the malformed ones and the error message, are synthetic test data.
FILES = {
    "THREE": "\ufeffPrice,Adj Close,Close,High,Low,Open,Volume\r\n\r\nTicker,T,T,T,T,T,T\r\nDate,,,,,,\r\n"
    "2024-01-02,9,4,2,3,1,5\r\n",
    "ADJ.B": 'Volume, Adj Close ,Date,Low,High,Open,Open,Note\n 5e0 ,4,2024-01-02,3,2,1,8,"x\n',
    "A+B C": FLAT + "2024-01-02,1,2,3,7,5\n2024-01-02,1,2,3,4,5\n"
    "2024-01-02,1,2,3,oops,5\n2024-02-30,1,2,3,4,5\n2024-01",
    "HEADER": FLAT,
    "LOWER": "Date,close,High,Low,volume\n2024-01-02,1,2,3,4\n",
    "ERROR": "Too many requests.",
    "BLANK": "\n  \n",
    "EMPTY": "",
}


def write_landing_files(folder, files):
    folder.mkdir(exist_ok=True)
    for symbol, text in files.items():
        (folder / f"{symbol}_historical.csv").write_bytes(text.encode())
    return str(folder)


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    (folder / "other.csv").write_text(FLAT + "2024-01-02,1,2,3,4,5\n")
    return write_landing_files(folder, FILES)


def test_audit_accounts_for_every_line(spark, landed):
    audit = {
        row[0].split("_")[0]: row[1:]
        for row in audit_price_files(read_price_files(spark, landed)).collect()
    }
    assert audit.keys() == FILES.keys()
    assert audit["A+B C"] == ("ok", "flat", None, 5, 3, 1, 1)
    assert audit["THREE"] == ("ok", "three_line", None, 1, 0, 0, 1)
    assert audit["HEADER"] == ("ok", "flat", None, 0, 0, 0, 0)
    assert audit["EMPTY"] == ("empty", None, None, 0, 0, 0, 0)


def test_missing_symbols_raise_unless_skip_missing_is_set(spark, landed):
    with pytest.raises(FileNotFoundError, match="GONE_historical.csv"):
        read_bars(spark, landed, ["THREE", "GONE"])
    assert collect_sorted_rows(
        read_bars(spark, landed, ["^THREE", "GONE"], skip_missing=True).select("symbol")
    ) == [("^THREE",)]
    assert read_bars(spark, landed, ["GONE"], skip_missing=True).count() == 0


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere does not exist"):
        read_bars(spark, f"{tmp_path}/nowhere")


@pytest.fixture
def source(session, tmp_path):
    """Create a landing directory with files that ``session`` splits into multiple input partitions."""

    def make_csv_lines(count):
        return "".join(
            f"{day(n % 700)},{n},2,3,{'oops' if n % 11 == 0 else 4},5\r\n"
            for n in range(count)
        )

    three_line_header = "Price,Open,High,Low,Close,Volume\n"
    skipped_line = "2020-01-01,1,2,3,4,5\n"
    duplicate_line = "2020-01-02,1,2,3,4,5\n"
    files = {
        "LARGE": "\ufeff" + FLAT + make_csv_lines(2500),
        "LATE HEADER": " \n" * 6000
        + three_line_header
        + "Ticker\nDate\n"
        + make_csv_lines(900),
        "SHORT HEADER": three_line_header
        + skipped_line
        + duplicate_line
        + make_csv_lines(500)
        + duplicate_line,
        "CUT HEADER": three_line_header + skipped_line,
        **FILES,
    }
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    return write_landing_files(tmp_path / "landed", files)


def test_split_read_of_large_file_matches_whole_file_read(session, source):
    assert (
        session.read.text(
            f"{source}/LARGE_historical.csv", lineSep="\n"
        ).rdd.getNumPartitions()
        > 5
    )
    bars = read_bars(session, source)
    assert collect_sorted_rows(bars) == collect_sorted_rows(
        parse_price_files(read_price_files(session, source)).drop("file_name")
    )
    # The last record for the second day (n=2101) is malformed, so the previous one is kept.
    assert column(bars.filter("symbol = 'LARGE'"), "open_price")[:3] == [
        2100,
        1401,
        2102,
    ]


def test_split_file_audit_matches_whole_file_audit(session, source):
    actual = audit_landing(session, source)
    expected = audit_price_files(read_price_files(session, source))
    assert actual.dtypes == expected.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_split_file_stream_matches_whole_file_bars_and_rejections(
    session, source, output
):
    job = PriceFileStream(session, output)
    whole_files_df = read_price_files(session, source)
    job.catch_up(stream_price_folder(session, source, files_per_batch=8))
    assert collect_sorted_rows(job.table.read()) == collect_sorted_rows(
        parse_price_files(whole_files_df)
    )
    assert collect_sorted_rows(job.rejected.read()) == collect_sorted_rows(
        rejected_files(whole_files_df)
    )
