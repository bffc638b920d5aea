"""Queries that run each operator on its input table, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from logloom.llm.decontamination import find_overlap
from logloom.llm.documents import DOC_KEY_COLUMNS, in_fold, key_columns
from logloom.llm.extraction import count_features, extract_main_text
from logloom.llm.identifiers import PII_PATTERNS, SEED_PATTERNS
from logloom.llm.language_model import score_texts, train_language_model
from logloom.llm.neighbours import nearest_neighbours
from logloom.llm.pii import find_personal_data
from logloom.llm.quality import fit_quality_model, score_quality
from logloom.llm.simhash import find_near_duplicate_groups
from logloom.llm.stages import QUALITY_THRESHOLD, pack_sequences
from logloom.llm.tables import (
    label_is_held_out,
    read_corpus_table,
    load_training_examples,
)
from logloom.llm.toxicity import fit_toxicity_model, score_toxicity
from logloom.operators.skew import join_lookup

TOXICITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(load_training_examples(docs, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(load_training_examples(docs, data_dir, "toxic"))
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "n_clauses", "worst_clause"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with explicit article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, count_features(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlap(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull("longest_match.length").alias("longest_match"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each piece."""
    return pack_sequences(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


WORD_FREQUENCY_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ), ' ')) AS token
    FROM documents JOIN id_checksums USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out), order=3)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: a count for each standard type, a digest of those spans, and all detected spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = [pattern.kind for pattern in PII_PATTERNS]
    is_standard = col("is_seed") & col("kind").isin(kinds)
    kind_order = array_position(
        lit([pattern.kind for pattern in SEED_PATTERNS]), col("kind")
    )
    span_entry = struct(
        kind_order, "start", concat_ws(":", "kind", "start", "end").alias("span")
    )

    def concat_sorted_spans(entries: Column) -> Column:
        return array_join(sort_array(collect_list(entries))["span"], ",")

    pii_by_doc = find_personal_data(docs).groupBy(*DOC_KEY_COLUMNS)
    pii_by_doc = pii_by_doc.agg(
        *[count_if(is_standard & (col("kind") == kind)).alias(kind) for kind in kinds],
        concat_sorted_spans(when(is_standard, span_entry)).alias("standard"),
        concat_sorted_spans(span_entry).alias("spans"),
    )
    return join_lookup(
        docs.select(*key_columns()), pii_by_doc, *DOC_KEY_COLUMNS, how="left"
    ).select(
        "doc_id",
        *[zeroifnull(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(ifnull("standard", lit("")), 256).alias("base_sha256"),
        ifnull("spans", lit("")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_scores,
        embedding_neighbours,
        toxicity_scores,
        page_texts,
        benchmark_overlap,
        packed_sequences,
        language_model_scores,
        personal_data,
        simhash_groups,
    )
}


def _select_predictions(
    scored_docs: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )
