"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The first pass over the texts counts words and assigns their ids. The second counts the highest-order n-grams, then
shuffles each order's totals to the next lower order: an n-gram adds 1 to the continuation count of its suffix, and
its count to the statistics of its prefix. Records are keyed by the hash of the full n-gram and pre-aggregated before
the shuffle, so frequent words and contexts don't cause skew. Scoring requires no shuffle.

Texts are split on ASCII whitespace, lowercased (A-Z only) and given an end token. Null texts are treated as empty.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.llm.arrays import segment_sums
from logloom.llm.hash_arrays import (
    HASH_BITS,
    SHORT_TAIL_BITS,
    Columns,
    HashTable,
    Shard,
    pack_shard,
    hash_rows,
)
from logloom.llm.tallies import Tally, from_blocks, concat_tallies, to_blocks
from logloom.llm.words import iter_text_chunks, split_words, make_text_udf
from logloom.session import SHUFFLE_PARTITIONS
from logloom.sources.files import Files
from logloom.sources.scratch import scratch_folder

_UNKNOWN, _START, _FIRST_WORD = range(3)
_END = b"\n"
_MANIFEST = "model.json"
_MAPPED_SHARDS = 16384
# Kneser-Ney discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_SCORES = "struct<n_tokens long, n_known long, base_score double, score double>"

# Each shuffled row holds either a block of counts or the metadata of a written shard. Order 0 is the vocabulary.
# The metadata's "figures" are the shard's total count, followed by its counts of counts for 1, 2, 3, 4 and 5+.
_BLOCK = {"size": pa.int64(), "widths": pa.binary(), "block": pa.binary()}
_RECEIPT = {"order": pa.int64(), "file": pa.string(), "figures": pa.list_(pa.int64())}
_ROW = pa.schema({"shard": pa.int64(), **_BLOCK, **_RECEIPT})


class LanguageModel(NamedTuple):
    """A trained n-gram model. ``tables[0]`` maps words to (count, id), and ``tables[n]`` maps n-grams to counts.

    Lower-order tables store the continuation count, followed by four statistics for the n-gram as a context:
    the total count of its successors, and the number of successors with counts of 1, 2 and 3+.
    """

    folder: str
    tables: Sequence[HashTable]
    figures: Sequence[Sequence[int]]

    @property
    def n_tokens(self) -> int:
        return self.figures[0][0]

    @property
    def n_words(self) -> int:
        return sum(self.figures[0][1:])

    def discounts(self, order: int) -> list[float]:
        n = self.figures[order]
        if not all(n[1:5]):
            return _FALLBACK_DISCOUNTS
        estimates = [
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            for count in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 1 << 20,
) -> LanguageModel:
    """Train on every ``text``, including duplicates, and save to ``folder`` (default: a new shared scratch folder).

    Each task holds about ``shard_tokens`` n-grams in memory, at roughly 200 bytes each. Every task attempt writes
    its own files and only those from the successful attempt are used, so training tolerates executor loss.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select("text")
    folder = Files(spark).qualified(folder or scratch_folder(spark, "model"))
    files: list[list[str | None]] = []
    count_stats = np.zeros((order + 1, 6), np.int64)

    def build_count_tables(
        tally_of: Callable[[pa.Array], Tally], orders: range, n_shards: int
    ) -> None:
        schema = from_arrow_schema(_ROW)
        df = texts_df.mapInArrow(
            partial(
                _preaggregate_counts,
                tally_of=tally_of,
                n_shards=n_shards,
                limit=shard_tokens,
            ),
            schema,
        )
        for n in reversed(orders):
            df = df.groupBy("shard").applyInArrow(
                _make_shard_writer(folder, n, n_shards), schema
            )
            files.append([None] * n_shards)
        for metadata in df.collect():
            files[metadata.order][metadata.shard] = metadata.file
            count_stats[metadata.order] += metadata.figures

    build_count_tables(_count_words, range(1), int(spark.conf.get(SHUFFLE_PARTITIONS)))
    vocabulary = HashTable(files[0], 2)
    count_ngrams = partial(
        _count_ngrams,
        order=order,
        vocabulary=vocabulary,
        shards=_ShardLoader(spark, folder, [vocabulary]),
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        -(-int(count_stats[0, 0]) // shard_tokens),
    )
    build_count_tables(count_ngrams, range(1, order + 1), n_shards)
    tables = [
        vocabulary,
        *(HashTable(files[n], 1 if n == order else 5) for n in range(1, order + 1)),
    ]
    Files(spark).create_text(
        f"{folder}/{_MANIFEST}",
        json.dumps({"tables": tables, "figures": count_stats.tolist()}),
    )
    return load_language_model(spark, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    files = Files(spark)
    manifest = json.loads(files.read_text(f"{folder}/{_MANIFEST}"))
    return LanguageModel(
        files.qualified(folder),
        [HashTable(*table) for table in manifest["tables"]],
        manifest["figures"],
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` columns.

    ``score`` is the log10 probability of the full ``text``, with out-of-vocabulary words mapped to one unknown token.
    ``base_score`` is the same under a unigram model with add-one smoothing. Both are 0 if the model was trained on
    an empty corpus.
    """
    shards = _ShardLoader(docs.sparkSession, model.folder, model.tables)
    scores = make_text_udf(partial(_score_batch, model=model, shards=shards), _SCORES)(
        "text"
    )
    scored_df = docs.withColumns(
        {name: scores[name] for name in ("n_tokens", "n_known", "base_score", "score")}
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


class _ShardLoader:
    """Open shards within a task: directly if the folder is mounted, otherwise from the executor's SparkFiles copy."""

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[HashTable]):
        self.mount, self.mapped = _mount_of(folder), None
        if not self.mount:
            for file in {file for table in tables for file in table.files if file}:
                spark.sparkContext.addFile(f"{folder}/{file}")

    def __call__(self, file: str) -> Shard:
        self.mapped = self.mapped or lru_cache(_MAPPED_SHARDS)(Shard)
        return self.mapped(
            os.path.join(self.mount, file) if self.mount else SparkFiles.get(file)
        )


def _mount_of(folder: str) -> str | None:
    return folder.removeprefix("file:") if folder.startswith("file:") else None


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct tokens, each token's index into them, and the offsets of the texts."""
    words = split_words(texts)
    token_indices, distinct_words = words.numbered()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*distinct_words.to_numpy(False), _END]),
        np.uint64,
    )
    token_indices = np.insert(token_indices, words.bounds[1:], len(distinct_words))
    return (
        (hashes >> 1).astype(np.int64),
        token_indices,
        words.bounds + np.arange(len(words.bounds)),
    )


def _lag_within_texts(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.ndarray | int
) -> np.ndarray:
    shifted = np.roll(values, 1, axis=-1)
    shifted[..., offsets[:-1]] = fill_value
    return shifted


def _count_words(texts: pa.Array) -> Tally:
    hashes, token_indices, _ = _tokenize(texts)
    return Tally([hashes], [np.bincount(token_indices)])


def _count_ngrams(
    texts: pa.Array, order: int, vocabulary: HashTable, shards: _ShardLoader
) -> Tally:
    hashes, token_indices, offsets = _tokenize(texts)
    ngram_keys = [vocabulary.look_up([hashes], shards)[1][token_indices]]
    for _ in range(order - 1):
        ngram_keys.insert(0, _lag_within_texts(ngram_keys[0], offsets, _START))
    return Tally(ngram_keys, [np.ones(len(token_indices), np.int8)])


def _preaggregate_counts(
    batches: Iterator[pa.RecordBatch],
    tally_of: Callable[[pa.Array], Tally],
    n_shards: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush() -> pa.RecordBatch:
        tally = concat_tallies(buffer)
        buffer.clear()
        return pa.RecordBatch.from_pylist(to_blocks(tally.summed(), n_shards), _ROW)

    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            buffer.append(tally_of(texts))
            if sum(len(tally.keys[0]) for tally in buffer) >= limit:
                yield flush()
    if buffer:
        yield flush()


def _make_shard_writer(
    folder: str, order: int, n_shards: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that aggregates and writes one shard of the given order.

    The function returns all incoming and new shard metadata, plus the count blocks for the next lower order.
    """
    folder_uri = _mount_of(folder) or folder

    def write_shard(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        shard_id = rows[0]["shard"]
        blocks = [row for row in rows if row["block"]]
        output_rows = [row for row in rows if row["file"]]
        if blocks:
            keys, values = from_blocks(blocks, max(order, 1)).summed()
            counts = values[0]
            if order == 0:
                # Assign small ids to frequent words to keep the encoded blocks compact.
                values = [
                    counts,
                    _FIRST_WORD
                    + np.argsort(np.argsort(-counts, kind="stable")) * n_shards
                    + shard_id,
                ]
            file = f"order{order}-{shard_id}-{uuid4().hex}.arrow"
            filesystem, path = FileSystem.from_uri(folder_uri)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{file}") as stream:
                stream.write(
                    pack_shard(
                        hash_rows(keys),
                        values,
                        n_shards,
                        SHORT_TAIL_BITS if order else HASH_BITS,
                    )
                )
            count_stats = [
                int(counts.sum()),
                *np.bincount(np.minimum(counts, 5), minlength=6)[1:].tolist(),
            ]
            output_rows.append(
                {
                    "shard": shard_id,
                    "order": order,
                    "file": file,
                    "figures": count_stats,
                }
            )
            if order > 1 and counts.any():
                output_rows += _build_lower_order_blocks(
                    [key[counts > 0] for key in keys], counts[counts > 0], n_shards
                )
        return pa.Table.from_pylist(output_rows, _ROW)

    return write_shard


def _build_lower_order_blocks(
    ngram_keys: Columns, counts: np.ndarray, n_shards: int
) -> list[dict]:
    def zeros(tally: Tally) -> list[np.ndarray]:
        return [np.zeros(len(tally.keys[0]), np.int8)]

    tally = Tally(ngram_keys[1:], [counts > 0]).summed()
    blocks = to_blocks(Tally(tally.keys, tally.counts + 4 * zeros(tally)), n_shards)
    tally = Tally(
        ngram_keys[:-1], [counts, counts == 1, counts == 2, counts > 2]
    ).summed()
    return blocks + to_blocks(Tally(tally.keys, zeros(tally) + tally.counts), n_shards)


def _score_batch(
    texts: pa.Array, model: LanguageModel, shards: _ShardLoader
) -> pa.Array:
    hashes, token_indices, offsets = _tokenize(texts)
    frequencies, word_ids = model.tables[0].look_up([hashes], shards)
    total, n1, n2, *n3_plus = model.figures[1]
    context_stats = np.array([[total], [n1], [n2], [sum(n3_plus)]])
    probability = np.full(len(token_indices), 1 / (model.n_words + 1))
    ngram_keys = [word_ids[token_indices]]
    for order, table in enumerate(model.tables[1:], start=1):
        entries = (
            table.look_up(ngram_keys, shards)
            if order > 1
            else table.look_up([word_ids], shards).take(token_indices, axis=1)
        )
        discounts = np.array([0, *model.discounts(order)])
        mass = (
            entries[0]
            - discounts[np.minimum(entries[0], 3)]
            + discounts[1:] @ context_stats[1:] * probability
        )
        np.divide(mass, context_stats[0], out=probability, where=context_stats[0] > 0)
        start_entry = table.look_up([np.array([_START])] * order, shards)
        context_stats = _lag_within_texts(entries[1:], offsets, start_entry[1:])
        ngram_keys.insert(0, _lag_within_texts(ngram_keys[0], offsets, _START))

    unigram_log_probs = np.log10(
        (frequencies + 1) / (model.n_tokens + model.n_words + 1)
    )
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(ngram_keys[-1] != _UNKNOWN, offsets),
        "base_score": segment_sums(unigram_log_probs[token_indices], offsets),
        "score": segment_sums(np.log10(probability), offsets),
    }
    return pa.record_batch(columns).to_struct_array()
