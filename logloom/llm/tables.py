"""Readers for the corpus tables in a data directory, and the training/held-out split of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logloom.llm.documents import in_fold, join_labels


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: documents, labels, benchmark, embeddings, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def label_is_held_out() -> Column:
    """Return a predicate for the held-out 25% of documents, whose labels must not be used for training."""
    return in_fold(4, 2)


def load_training_examples(
    docs: DataFrame, data_dir: str, label_column: str
) -> DataFrame:
    """Return ``text`` and ``label`` for documents that are labelled in ``label_column`` and not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~label_is_held_out()
    )
    return join_labels(docs, labels.select("doc_id", col(label_column).alias("label")))
