import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logloom.llm import language_model
from logloom.llm.hash_arrays import (
    SHORT_TAIL_BITS,
    HashTable,
    Shard,
    pack_shard,
    hash_rows,
)
from logloom.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from logloom.llm.queries import WORD_FREQUENCY_SCORES_SQL, language_model_scores
from logloom.llm.tallies import Tally, from_blocks, to_blocks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    connect_corpus_duckdb,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def ngrams(text, order):
    tokens = (
        ["^"] * (order - 1)
        + [f"w{word}" for word in re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))]
        + ["$"]
    )
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def fit_reference_model(texts, order):
    counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
    levels = []
    for _ in range(order):
        n = Counter(counts.values())
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if n[k] * n[k + 1] * n[1]
        ]
        discounts = [
            0,
            *(
                discounts
                if len(discounts) == 3 and min(discounts) > 0
                else [0.5, 1, 1.5]
            ),
        ]
        totals, backoff_mass = Counter(), defaultdict(float)
        for ngram, count in counts.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
        levels.insert(0, (counts, discounts, totals, backoff_mass))
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        prob = 1 / (len(levels[0][0]) + 1)
        for length, (counts, discounts, totals, backoff_mass) in enumerate(
            levels, start=1
        ):
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if totals[context]:
                prob = (
                    count - discounts[min(count, 3)] + backoff_mass[context] * prob
                ) / totals[context]
        return prob

    return probability


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_kneser_ney_model(spark, order):
    training = [(n, generate_text(n % 40, 200 + n)) for n in range(50)] + EDGE_CASE_ROWS
    documents = [
        *training,
        (100, generate_text(100)),
        (101, "the of " * 20 + "never seen before"),
    ]
    model = train_language_model(
        with_conflicting_columns(make_documents_df(spark, training)),
        order,
        shard_tokens=1000,
    )
    probability = fit_reference_model([text for _, text in training], order)
    expected = [
        (i, sum(math.log10(probability(ngram)) for ngram in ngrams(text, order)))
        for i, text in documents
    ]
    scored = score_texts(
        with_conflicting_columns(make_documents_df(spark, documents)), model
    )
    assert_same_rows(scored.select("doc_id", "score").collect(), expected)

    vocabulary = {ngram[0] for _, text in training for ngram in ngrams(text, 1)} | {
        "unknown"
    }
    context = ngrams(training[0][1], order)[7][1:]
    assert sum(probability((*context, word)) for word in vocabulary) == pytest.approx(1)


def test_counts_and_base_scores_match_reference_sql(spark, sample_data):
    scored = language_model_scores(spark, sample_data).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        connect_corpus_duckdb(sample_data).sql(WORD_FREQUENCY_SCORES_SQL).fetchall(),
    )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_saved_model_scores_very_long_text_from_copied_shards(
    spark, tmp_path, monkeypatch
):
    docs = make_documents_df(
        spark, [(1, "one two three " * 250_000), (2, "three two one")]
    )
    original_scores = rows(
        score_texts(docs, train_language_model(docs, folder=str(tmp_path))).drop("text")
    )
    assert [row[:3] for row in original_scores] == [(1, 750_001, 750_001), (2, 4, 4)]
    assert original_scores[0][-1] == pytest.approx(1, abs=1e-3)
    monkeypatch.setattr(language_model, "_mount_of", lambda folder: None)
    assert (
        rows(score_texts(docs, load_language_model(spark, str(tmp_path))).drop("text"))
        == original_scores
    )


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert rows(score_texts(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, "a b", 3, 0, 0, 0, 1)
    ]
    assert score_texts(make_documents_df(spark, []), model).isEmpty()


def test_counts_round_trip_through_blocks_and_shards(tmp_path):
    rng = np.random.default_rng(0)
    keys = [rng.choice([0, 1, 300, 2**62], 5000), rng.integers(0, 2000, 5000)]
    counts = [rng.choice([1, 255, 256, 2**40], 5000), np.zeros(5000, np.int8)]
    blocks = to_blocks(Tally(keys, counts), 3)
    shard_paths = [str(tmp_path / name) for name in "abc"]
    for block in blocks:
        summed = from_blocks([block, block], 2).summed()
        with open(shard_paths[block["shard"]], "wb") as file:
            file.write(
                pack_shard(hash_rows(summed.keys), summed.counts, 3, SHORT_TAIL_BITS)
            )
    expected = Counter()
    for first, second, count in zip(*keys, counts[0], strict=True):
        expected[first, second] += 2 * count
    lookup_keys = [keys[0], keys[1][::-1]]
    actual = HashTable(shard_paths, 2).look_up(lookup_keys, Shard)
    assert actual.tolist() == [
        [expected[key] for key in zip(*lookup_keys, strict=True)],
        [0] * 5000,
    ]
