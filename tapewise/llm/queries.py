"""Corpus queries with production settings. Each query is a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each stored as ``{name}.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tapewise.llm.cotraining import score_quality
from tapewise.llm.cross_polytope import CrossPolytopeConfig, find_near_duplicate_vectors
from tapewise.llm.language import fit_language_model
from tapewise.llm.minhash import MinHashConfig, find_near_duplicates
from tapewise.llm.mixing import MixConfig, plan_mix, cyclic_weights
from tapewise.llm.outliers import apply_quality_rules
from tapewise.llm.packing import pack
from tapewise.llm.recompression import recompress
from tapewise.llm.repeats import find_repeats
from tapewise.llm.sentence_pieces import SentencePieceTokenizer
from tapewise.llm.suffix_sort import SuffixSortMatcher
from tapewise.llm.tokenizing import tokenize
from tapewise.session import repartition_small_scan
from tapewise.sources.tables import stage

TRAINING_MIX = MixConfig(cyclic_weights((5, 2, 1)), budget_share=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "3m"

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"
KEPT_DIGEST_EXPR = "sha2(nvl(kept_bytes, X''), 256)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def prepare_for_arrow_udfs(docs: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, and cap the session's Arrow batch size unless it is already set.

    With Spark's defaults, a batch of full documents takes tens of megabytes, and the JVM and the Python worker each
    hold several off-heap copies of it.
    """
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_SETTING, conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE))
    return repartition_small_scan(docs)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_arrow_udfs(read_corpus_table(spark, data_dir, "documents"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and checksum their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize(
        docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH, word_by_word=True
    )
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged ``held_out`` are excluded from training."""
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{HOLDOUT_PREDICATE} AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=4, threshold=0.8)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(_read_documents(spark, data_dir), TRAINING_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus and return a digest of each document's remaining words."""
    matcher = recompress(_read_documents(spark, data_dir), window=20)
    deduplicated = find_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        matcher,
    )
    normalized_expr = (
        r"trim(regexp_replace(nvl(string(kept_bytes), ''), '\\s{2,}|[\\t-\\r]', ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_tokens AS n_words",
        "n_removed",
        f"sha2({normalized_expr}, 256) AS kept_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        CrossPolytopeConfig(threshold=0.95),
    )


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte sequences seen in an earlier document and return a digest of each document's remaining bytes."""
    deduplicated = find_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        SuffixSortMatcher(50),
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_tokens AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        f"{KEPT_DIGEST_EXPR} AS kept_sha256",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality rule results and outlier status within its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return the position of each piece."""
    return pack(
        stage(
            build_training_pieces(_read_documents(spark, data_dir)).drop("ids"),
            "pieces",
        ),
        SEQUENCE_LENGTH,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is high quality."""
    return score_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    tokenizer = SentencePieceTokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE),
    )
    return tokenizer.encode(
        _read_documents(spark, data_dir).select("doc_id", "text"), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
