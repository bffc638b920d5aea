"""Join labels and per-document results to documents, broadcasting where possible to avoid shuffling the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from logloom.sources.scratch import materialize

DOC_KEY_COLUMNS = ("doc_id", "text_hash")
MAX_BROADCAST_ROWS = 1_000_000
MAX_LABELS = 200_000


def key_columns() -> list[Column]:
    """Return the composite key of ID and text hash, which distinguishes documents with null or duplicate IDs."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def doc_join_condition(results: DataFrame, docs: DataFrame) -> Column:
    """Build the condition that joins rows keyed by ``DOC_KEY_COLUMNS`` to their documents."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        xxhash64(docs["text"]) == results["text_hash"]
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame of at most ``MAX_BROADCAST_ROWS`` rows. Spark shuffles larger ones as usual."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``how="semi"``) or drop (``"anti"``) the documents that match ``keys``, preserving all columns."""
    keys = materialize(keys.select(*DOC_KEY_COLUMNS), "keys")
    n_keys = keys.count()
    if n_keys == 0:
        return docs if how == "anti" else docs.limit(0)
    return docs.join(
        broadcast_if_small(keys, n_keys), doc_join_condition(keys, docs), how
    )


def join_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Labels are deterministically sampled down to at most ``max_labels`` rows so that they can be broadcast.
    Null IDs, other label values and exact duplicates are ignored.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .dropna()
        .distinct()
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        max_labels
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "label")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
