"""Queries that load, audit, clean and slice daily bars."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators.cleaning import clean_bars
from tapewise.plans.bars import ingest_price_files, refresh_bars, slice_universe
from tapewise.queries import inputs
from tapewise.session import work_folder
from tapewise.sources.logs import log_path, read_log
from tapewise.sources.price_files import audit_landing
from tapewise.universe import DEFAULT_UNIVERSE


def price_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid bars from all price files in the landing zone, in any supported header layout."""
    return ingest_price_files(
        spark, log_path(data_dir, "price_files"), work_folder(spark, "ingest")
    )


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's load status and its invalid, superseded and retained line counts."""
    return audit_landing(spark, log_path(data_dir, "price_files"))


def bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row in the load log for each symbol and day."""
    return clean_bars(read_log(spark, data_dir, "daily_bars"))


def bars_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed files into the existing history and return each bar with its merge status."""
    source = log_path(data_dir, "price_files")
    output = work_folder(spark, "refresh")
    return refresh_bars(spark, source, output, initial=inputs.bars(spark, data_dir))


def universe_slice(
    spark: SparkSession,
    data_dir: str,
    symbols: tuple[str, ...] = DEFAULT_UNIVERSE.funds,
    start: datetime.date = datetime.date(2025, 1, 2),
    end: datetime.date = datetime.date(2025, 7, 1),
) -> DataFrame:
    """Return bars for the given symbols in date order, by default the three funds in the first half of 2025."""
    return slice_universe(
        read_log(spark, data_dir, "daily_bars"),
        work_folder(spark, "slice"),
        symbols,
        start,
        end,
    )
