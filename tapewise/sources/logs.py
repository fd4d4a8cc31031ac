"""Input tables in a data folder, each stored as a Parquet file or folder named ``{table}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.session import read_with_small_splits

NEWS_FIELDS = (
    "symbol STRING, title STRING, time_published DATE, summary STRING, category_within_source STRING, "
    "overall_sentiment_score DOUBLE, overall_sentiment_label STRING, "
    "ticker_sentiment_score DOUBLE, ticker_sentiment_label STRING"
)
BAR_FIELDS = (
    "symbol STRING, trade_date DATE, "
    "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume DOUBLE"
)

# In every log table, ids increase in ingestion order.
SCHEMAS = {
    "daily_bars": f"row_id BIGINT, {BAR_FIELDS}, loaded_at TIMESTAMP_NTZ",
    "price_files": "file_name STRING, landed_at TIMESTAMP_NTZ, csv_text STRING",
    "context_closes": "quote_id BIGINT, symbol STRING, trade_date DATE, close_price DOUBLE",
    "news_articles": f"news_id BIGINT, {NEWS_FIELDS}, fetched_at TIMESTAMP_NTZ",
    "news_payloads": "fetch_id BIGINT, symbol STRING, fetched_at TIMESTAMP_NTZ, payload STRING",
    "encoder_vocab": "token STRING, weights ARRAY<FLOAT>",
    "transformer_files": "file_name STRING, content BINARY",
    "token_states": "news_id BIGINT, hidden_states ARRAY<ARRAY<FLOAT>>, attention_mask ARRAY<INT>",
    "direction_scores": (
        "score_id BIGINT, symbol STRING, model STRING, trade_date DATE, "
        "actual INT, predicted INT, score DOUBLE, logged_at TIMESTAMP_NTZ"
    ),
    "class_predictions": (
        "prediction_id BIGINT, run_id BIGINT, model STRING, split STRING, actual STRING, predicted STRING"
    ),
}


def log_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table within a data folder."""
    if table_name not in SCHEMAS:
        raise ValueError(
            f"Unknown table {table_name!r}; the tables are {', '.join(SCHEMAS)}."
        )
    return f"{data_dir}/{table_name}.parquet"


def read_log(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its stored schema, so missing columns are detected instead of read as null."""
    return spark.read.parquet(log_path(data_dir, table_name))


def stream_log(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's Parquet files from a folder. Read parallelism scales with the batch size."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return read_with_small_splits(
        spark,
        lambda session: session.readStream.load(
            folder, "parquet", SCHEMAS[table_name], **options
        ),
    )
