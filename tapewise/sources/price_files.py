"""Readers for landed CSV price files, one per symbol, named ``{symbol}_historical.csv``.

Each file has its own header: either one line of column names in any order, or three lines, the first starting with
``Price``. Spark's CSV reader supports one layout per scan, so files are read as text and parsed with native expressions.

Loads, audits and streams scan a folder line by line, so large files are split across tasks, and then join each file's
header back to its lines. An archive stores one row per file, with ``file_name`` and ``csv_text`` columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.numbers import parse_decimal
from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    literal,
    aggregate_by,
)
from tapewise.functions.text import parse_day
from tapewise.operators.cleaning import (
    BAR_COLUMNS,
    BAR_NUMERIC_COLUMNS,
    deduplicate_latest,
    require_columns,
)
from tapewise.operators.ordering import join_group_values, union_by_name
from tapewise.session import repartition_small_scan
from tapewise.sources.folders import Folder
from tapewise.sources.tables import stage

FILE_SUFFIX = "_historical.csv"

# Maps each required CSV header to its bar column. Missing headers are reported in this order.
HEADER_TO_COLUMN = {
    "Date": "trade_date",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Volume": "volume",
}
THREE_LINE_HEADER_MARKER = "Price"
FALLBACK_CLOSE_HEADER = "Adj Close"

# File names in the scan metadata are URL-encoded, but a plus sign is literal and must not decode to a space.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
_FILE_COLUMNS = (_FILE_NAME, "value AS csv_text")
_LINE_COLUMNS = (
    "_metadata.file_path",
    _FILE_NAME,
    "_metadata.file_block_start AS block",
    "value AS line",
)
_LINE_READ_OPTIONS = {"lineSep": "\n", "pathGlobFilter": f"?*{FILE_SUFFIX}"}

_HAS_SYMBOL = (
    f"endswith(file_name, '{FILE_SUFFIX}') AND length(file_name) > {len(FILE_SUFFIX)}"
)
_SYMBOL = f"left(file_name, length(file_name) - {len(FILE_SUFFIX)})"
_POSITION_COLUMNS = tuple(f"{column}_at" for column in HEADER_TO_COLUMN.values())
_STATUS_COLUMNS = ("file_name", "status", "missing_columns")
_AUDIT_COLUMNS = ("file_name", "status", "layout", "missing_columns")
_LINE_COUNT_COLUMNS = (
    "data_lines",
    "data_lines - valid_lines AS invalid_lines",
    "valid_lines - kept_lines AS superseded_lines",
    "kept_lines",
)


class PriceFiles(NamedTuple):
    """Result of a load: the valid ``bars``, and the ``rejected`` files with their rejection reasons."""

    bars: DataFrame
    rejected: DataFrame


def file_name_of(symbol: str) -> str:
    """Return the price file name for a symbol, stripping the caret from index symbols."""
    return symbol.replace("^", "") + FILE_SUFFIX


def read_price_files(
    spark: SparkSession,
    source: str,
    symbols: Sequence[str] | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Read a landing folder or a ``.parquet`` archive of landed files, returning one row per file.

    If ``symbols`` is given, only their files are read, and a missing file raises unless ``skip_missing`` is set.
    """
    if _is_archive(source):
        files = require_columns(
            spark.read.parquet(*_resolve_paths(spark, source)),
            ["file_name", "csv_text"],
        )
        if symbols is not None:
            requested_names = list(map(file_name_of, symbols))
            files = files.filter(files["file_name"].isin(requested_names))
            found_names = [
                row.file_name for row in files.select("file_name").distinct().collect()
            ]
            _check_missing_files(source, requested_names, found_names, skip_missing)
        return repartition_small_scan(files)
    paths = _resolve_paths(spark, source, symbols, skip_missing)
    raw_files = spark.read.text(paths, wholetext=True, pathGlobFilter=f"*{FILE_SUFFIX}")
    return raw_files.selectExpr(*_FILE_COLUMNS).unionByName(
        empty_price_files(spark, paths)
    )


def _is_archive(source: str) -> bool:
    return str(source).rstrip("/").endswith(".parquet")


def _resolve_paths(
    spark: SparkSession,
    source: str,
    symbols: Sequence[str] | None = None,
    skip_missing: bool = False,
) -> list[str]:
    folder = Folder(spark, source)
    if not folder.exists():
        raise FileNotFoundError(f"The price folder {source} does not exist.")
    if symbols is None:
        return [folder.path]
    requested_names = sorted(set(map(file_name_of, symbols)))
    found_names = [name for name in requested_names if folder.exists(name)]
    _check_missing_files(source, requested_names, found_names, skip_missing)
    return [f"{folder.path}/{name}" for name in found_names]


def _check_missing_files(
    source: str,
    requested_names: Sequence[str],
    found_names: Sequence[str],
    skip_missing: bool,
) -> None:
    missing_names = sorted(set(requested_names) - set(found_names))
    if missing_names and not skip_missing:
        raise FileNotFoundError(
            f"{source} lacks the price files {', '.join(missing_names)}."
        )


def empty_price_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per zero-byte file, since a scan produces no rows for them.

    They are found by anti-joining the scan's file listing with its rows. The names stay in the JVM, and no file is opened.
    """
    scan = spark.read.load(paths, "binaryFile", pathGlobFilter=f"*{FILE_SUFFIX}")
    jvm = spark.sparkContext._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    input_files_ds = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_names = DataFrame(input_files_ds.toDF(), spark).selectExpr(
        "substring_index(value, '/', -1) AS name"
    )
    empty_files = file_names.join(
        scan.selectExpr("_metadata.file_name AS name"), "name", "left_anti"
    )
    return empty_files.selectExpr(
        "named_struct('file_name', name) AS _metadata", "'' AS value"
    ).selectExpr(*_FILE_COLUMNS)


def stream_price_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a landing folder as one row per line. Each micro-batch contains complete files, as ``PriceLines`` expects."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return (
        reader.text(folder, **_LINE_READ_OPTIONS)
        .selectExpr(*_LINE_COLUMNS)
        .withMetadata("file_name", {"folder": folder})
    )


def watched_folder(stream: DataFrame) -> str | None:
    """Return the landing folder of a stream created by ``stream_price_folder``, or None for any other source."""
    return stream.schema["file_name"].metadata.get("folder")


def _strip_bom_and_cr(column: str) -> str:
    return rf"replace(replace({column}, '\uFEFF'), '\r')"


def _with_header(files: DataFrame) -> DataFrame:
    """Split each price file into its non-blank ``lines`` and add the columns from ``_parse_header``."""
    lines_expr = (
        rf"filter(split({_strip_bom_and_cr('csv_text')}, '\n'), x -> trim(x) != '')"
    )
    # Exploding a one-element array keeps the optimizer from repeating the split in every downstream filter.
    return _parse_header(
        files.filter(_HAS_SYMBOL).selectExpr(
            "file_name", f"explode(array({lines_expr})) AS lines"
        )
    )


def _parse_header(files: DataFrame) -> DataFrame:
    """Derive each file's ``layout``, ``status`` and column positions from the first element of ``lines``."""
    with_header = files.selectExpr(
        "*",
        "explode(array(transform(split(get(lines, 0), ','), x -> trim(x)))) AS header",
    )

    def position_expr(header: str) -> str:
        return f"int(nullif(array_position(header, {literal(header)}), 0) - 1)"

    is_three_line = f"header[0] = {literal(THREE_LINE_HEADER_MARKER)}"
    positions = {
        f"{column}_at": position_expr(header)
        for header, column in HEADER_TO_COLUMN.items()
    }
    positions["trade_date_at"] = f"if({is_three_line}, 0, {position_expr('Date')})"
    positions["close_price_at"] = (
        f"coalesce({position_expr('Close')}, {position_expr(FALLBACK_CLOSE_HEADER)})"
    )
    missing_headers = ", ".join(
        f"if({column}_at IS NULL, '{header}', NULL)"
        for header, column in HEADER_TO_COLUMN.items()
    )
    with_layout = add_columns(with_header, positions).selectExpr(
        "*",
        f"CASE WHEN {is_three_line} THEN 'three_line' WHEN header IS NOT NULL THEN 'flat' END AS layout",
        f"CASE WHEN header IS NOT NULL THEN nullif(concat_ws(',', {missing_headers}), '') END AS missing_columns",
    )
    status_expr = "CASE WHEN header IS NULL THEN 'empty' WHEN missing_columns IS NULL THEN 'ok' ELSE 'missing_columns' END"
    return add_columns(with_layout, {"status": status_expr})


def _data_lines(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse accepted files into typed rows with a ``valid`` flag. A rejected file yields one row with a null line number."""
    body_expr = "CASE WHEN status = 'ok' THEN slice(lines, if(layout = 'three_line', 4, 2), size(lines)) END"
    return _parse_data_lines(
        files.selectExpr(
            *keep_columns,
            *_POSITION_COLUMNS,
            f"posexplode_outer({body_expr}) AS (line_number, line)",
        ),
        keep_columns,
    )


def _parse_data_lines(lines: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    raw_fields = lines.selectExpr("*", "split(line, ',') AS cells").selectExpr(
        *keep_columns,
        "line_number",
        *(
            f"trim(get(cells, {column}_at)) AS {column}"
            for column in HEADER_TO_COLUMN.values()
        ),
    )
    parse_exprs = ", ".join(
        f"{(parse_day if column == 'trade_date' else parse_decimal)(column)} AS {column}"
        for column in HEADER_TO_COLUMN.values()
    )
    parsed = raw_fields.selectExpr(
        *keep_columns, "line_number", f"inline(array(struct({parse_exprs})))"
    )
    return add_columns(
        parsed,
        {
            "valid": " AND ".join(
                f"{column} IS NOT NULL" for column in HEADER_TO_COLUMN.values()
            )
        },
    )


def parse_price_files(files: DataFrame) -> DataFrame:
    """Parse files into bars with their source ``file_name``, keeping the last valid line per file and date."""
    valid_lines = (
        _data_lines(_with_header(files), ["file_name"]).filter("valid").drop("valid")
    )
    bars = deduplicate_latest(valid_lines, ["file_name", "trade_date"], ["line_number"])
    return add_columns(bars, {"symbol": _SYMBOL}).select(*BAR_COLUMNS, "file_name")


def validate_price_files(files: DataFrame) -> DataFrame:
    """Return each price file's ``status`` (``ok``, ``empty`` or ``missing_columns``) and any missing columns."""
    return _with_header(files).select(*_STATUS_COLUMNS)


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the validation results for files that are empty or missing required columns."""
    return validate_price_files(files).filter("status != 'ok'")


def audit_price_files(files: DataFrame) -> DataFrame:
    """Report each file's validation status and its counts of invalid, superseded and kept lines."""
    count_exprs = {
        "data_lines": "count(line_number)",
        "valid_lines": "count_if(valid)",
        "kept_lines": "count(DISTINCT if(valid, trade_date, NULL))",
    }
    return aggregate_by(
        _data_lines(_with_header(files), _AUDIT_COLUMNS), _AUDIT_COLUMNS, count_exprs
    ).selectExpr(*_AUDIT_COLUMNS, *_LINE_COUNT_COLUMNS)


class PriceLines:
    """Two-pass parser for price files of any size, scanned as one row per line.

    The first pass extracts and stages each file's first three lines. The second uses those headers to parse all lines.
    Zero-byte files have no lines and do not appear here; see ``empty_price_files``.
    """

    def __init__(self, scan: DataFrame):
        self._lines = scan.selectExpr(
            "file_path",
            "file_name",
            "struct(block, monotonically_increasing_id() AS place) AS line_number",
            f"{_strip_bom_and_cr('line')} AS line",
        )
        rank_expr = "row_number() OVER (PARTITION BY file_path ORDER BY trim(line) = '', line_number) AS rank"
        aggregations = {
            "lines": "filter(array_sort(collect_list(struct(rank, line))).line, x -> trim(x) != '')"
        }
        first_lines = aggregate_by(
            self._lines.selectExpr("*", rank_expr).filter("rank <= 3"),
            ["file_path", "file_name"],
            aggregations,
        )
        self._files = stage(_parse_header(first_lines), "price-headers")

    def _data_lines(self) -> DataFrame:
        """Parse the lines of accepted files with ``copies`` set to 1, and repeat each header line with -1.

        Line numbers depend on the input splits, so they are not comparable between passes. Header lines cancel out
        when ``copies`` is summed instead. They sort first, so one is selected for a date only if no other line has it.
        """
        accepted_files = self._files.filter("status = 'ok'")
        non_blank_lines = self._lines.filter("trim(line) != ''")
        accepted_lines = join_group_values(
            non_blank_lines.drop("file_name"),
            accepted_files.drop("lines"),
            ["file_path"],
        )
        header_expr = (
            "explode(slice(lines, 1, if(layout = 'three_line', 3, 1))) AS line"
        )
        header_lines = accepted_files.selectExpr(
            "file_name", *_POSITION_COLUMNS, header_expr, "-1 AS copies"
        )
        return _parse_data_lines(
            union_by_name(accepted_lines.selectExpr("*", "1 AS copies"), header_lines),
            ["file_name", "copies"],
        )

    def bars(self) -> DataFrame:
        """Return the deduplicated bars, matching the output of ``parse_price_files``."""
        aggregations = {
            "last": f"max_by(struct({format_column_list(BAR_NUMERIC_COLUMNS)}), line_number)",
            "copies": "sum(copies)",
        }
        bars = aggregate_by(
            self._data_lines().filter("valid"),
            ["file_name", "trade_date"],
            aggregations,
        ).filter("copies > 0")
        return bars.selectExpr(
            f"{_SYMBOL} AS symbol", "trade_date", "last.*", "file_name"
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation result, matching the output of ``validate_price_files``."""
        return self._files.select(*_STATUS_COLUMNS)

    def audit(self) -> DataFrame:
        """Return each file's status and line counts, matching the output of ``audit_price_files``."""
        line_dates = self._data_lines().selectExpr(
            "file_name", "if(valid, trade_date, NULL) AS day", "copies"
        )
        daily_counts = aggregate_by(
            line_dates, ["file_name", "day"], {"copies": "sum(copies)"}
        )
        count_exprs = {
            "data_lines": "sum(copies)",
            "valid_lines": "sum(if(day IS NULL, 0, copies))",
            "kept_lines": "count_if(day IS NOT NULL AND copies > 0)",
        }
        with_counts = self._files.join(
            aggregate_by(daily_counts, ["file_name"], count_exprs), "file_name", "left"
        )
        return with_counts.fillna(0, list(count_exprs)).selectExpr(
            *_AUDIT_COLUMNS, *_LINE_COUNT_COLUMNS
        )


def _scan_lines(spark: SparkSession, paths: list[str]) -> PriceLines:
    return PriceLines(
        spark.read.text(paths, **_LINE_READ_OPTIONS).selectExpr(*_LINE_COLUMNS)
    )


def audit_landing(spark: SparkSession, source: str) -> DataFrame:
    """Audit every price file in a landing folder or a ``.parquet`` archive."""
    if _is_archive(source):
        return audit_price_files(read_price_files(spark, source))
    paths = _resolve_paths(spark, source)
    return union_by_name(
        _scan_lines(spark, paths).audit(),
        audit_price_files(empty_price_files(spark, paths)),
    )


def load_price_files(
    spark: SparkSession,
    source: str,
    symbols: Sequence[str] | None = None,
    skip_missing: bool = False,
) -> PriceFiles:
    """Load the last valid bar per file and date, and report rejected files. See ``read_price_files`` for the arguments."""
    if not _is_archive(source):
        paths = _resolve_paths(spark, source, symbols, skip_missing)
        lines = _scan_lines(spark, paths)
        validation_results = union_by_name(
            lines.verdicts(), validate_price_files(empty_price_files(spark, paths))
        )
        return PriceFiles(
            lines.bars().drop("file_name"), validation_results.filter("status != 'ok'")
        )
    files = read_price_files(spark, source, symbols, skip_missing)
    return PriceFiles(parse_price_files(files).drop("file_name"), rejected_files(files))


def read_bars(
    spark: SparkSession,
    source: str,
    symbols: Sequence[str] | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Read the valid bars from a landing folder, restoring the caret in any requested index symbols."""
    bars = load_price_files(spark, source, symbols, skip_missing).bars
    symbol_mapping = {
        symbol.replace("^", ""): symbol for symbol in symbols or () if "^" in symbol
    }
    return bars.replace(symbol_mapping, subset="symbol") if symbol_mapping else bars
