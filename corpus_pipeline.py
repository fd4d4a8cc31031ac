"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as the next
stage's ``docs``, so losing an executor only recomputes that executor's tasks. All stages but the last preserve their
input columns, whatever their names. Every stage processes texts of any length without truncation and returns empty
output for empty input. This module is logically part of ``tapewise.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.sql import quoted
from tapewise.llm.language import fit_language_model
from tapewise.llm.minhash import MinHashConfig, drop_near_duplicates
from tapewise.llm.mixing import mix_documents
from tapewise.llm.packing import pack
from tapewise.llm.queries import (
    SEQUENCE_LENGTH,
    TRAINING_MIX,
    prepare_for_arrow_udfs,
    read_corpus_table,
    build_training_pieces,
)
from tapewise.llm.repeats import remove_repeats
from tapewise.llm.suffix_sort import SuffixSortMatcher
from tapewise.sources.tables import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language misses the 0.5 probability threshold.

    This also drops null and empty texts. Rows with a null ``lang`` are excluded from training but still scored. If no
    row has a ``lang``, every text containing a letter is kept. With hundreds of distinct ``lang`` values, the model is
    trained only on the most frequent. Duplicate rows get the same prediction.
    """
    docs = prepare_for_arrow_udfs(docs)
    return fit_language_model(docs).keep_identified(docs, min_score=0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping the document with the smallest id in each near-duplicate cluster.

    Rows with a null or blank text or a null id never match and are kept. Rows with the same id and text are
    deduplicated to one row.
    """
    return drop_near_duplicates(
        prepare_for_arrow_udfs(docs), MinHashConfig(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document.

    A document is dropped if the removal leaves it with no words. Null and empty texts pass through unchanged. Null ids
    sort last, and rows that share an id are not deduplicated against each other.
    """
    return remove_repeats(docs, SuffixSortMatcher(window=50))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights, preserving their ids.

    A null source is treated as its own source. Texts with no words are dropped, identical rows are sampled together,
    and ties are broken by a hash so that reruns are deterministic.
    """
    return mix_documents(docs, TRAINING_MIX).select(*map(quoted, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    Sequences are shuffled so that training in sequence id order sees the target source mix from the start, and copies
    of a document are not adjacent. Every row is packed, even with a null or duplicate id. A null or empty text
    produces only the end token.
    """
    pieces = stage(
        build_training_pieces(prepare_for_arrow_udfs(docs)),
        "pieces",
        compression="zstd",
    )
    return pack(pieces, SEQUENCE_LENGTH, scatter=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
