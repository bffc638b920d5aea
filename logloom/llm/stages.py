"""Pipeline stages from raw documents to training sequences, as functions of ``(spark, docs, data_dir)``.

Every stage except the last returns rows of ``docs`` with the same columns. All accept null ids and texts, duplicate
rows, extra columns and empty tables; see the underlying operator for how these are handled. Unlike the operators,
the stages change one session config, unless it is already set: the Arrow batch size for texts sent to Python.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from logloom.llm.decontamination import drop_contaminated
from logloom.llm.packing import pack_pieces
from logloom.llm.pii import find_personal_data, redact
from logloom.llm.quality import drop_low_quality, fit_quality_model
from logloom.llm.simhash import drop_near_duplicates
from logloom.llm.tables import read_corpus_table, load_training_examples
from logloom.llm.tokens import tokenize_documents

QUALITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled ``docs`` and drop low-scoring documents, including those with no words.

    If ``docs`` has no training labels (e.g. a new crawl), train on the labelled documents in ``data_dir`` instead.
    """
    _use_small_batches(spark)
    model = fit_quality_model(load_training_examples(docs, data_dir, "quality"))
    if not any(model.class_sizes):
        corpus_docs = read_corpus_table(spark, data_dir, "documents")
        model = fit_quality_model(
            load_training_examples(corpus_docs, data_dir, "quality")
        )
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more."""
    _use_small_batches(spark)
    return drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=13, min_percent=5
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders. All rows are kept, and ``n_chars`` is recomputed if present."""
    redacted_docs = redact(docs, find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted_docs
    return redacted_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement and a checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    _use_small_batches(spark)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(docs, tokenizer_file, SEQUENCE_LENGTH, by_word=True)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size if unset: the default is 64 MB, and a task holds several off-heap copies."""
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
