import hashlib
import random
import re
from collections import defaultdict
from difflib import SequenceMatcher

import pytest

from logloom.llm.decontamination import drop_contaminated, find_overlap
from logloom.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(documents, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in set(documents):
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def findings(overlap):
    return rows(
        overlap.select("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    )


def test_overlap_matches_brute_force(spark, sample_data):
    documents = read_table_rows(sample_data, "documents", "doc_id", "text")
    items = read_table_rows(sample_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, contaminated in brute_force_contamination(
            documents, items
        )
    ]
    assert rows(
        benchmark_overlap(spark, sample_data).drop("longest_match")
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_repetitive_and_edge_case_texts_match_brute_force(spark, block_bytes):
    rng = random.Random(1)

    def random_text(max_words):
        return " ".join(
            rng.choices(["a", "B,", "é"], [5, 2, 1], k=rng.randint(3, max_words))
        )

    items = [(n % 12, random_text(12)) for n in range(15)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "TWICE"),
        (22, "a " * 30),
        (22, "a " * 30),
        (23, "x Ünïcödé"),
    ]
    documents = (
        [(n, random_text(30)) for n in range(150)]
        + EDGE_CASE_ROWS
        + [(500, "a " * 2000)]
    )
    docs = with_conflicting_columns(make_documents_df(spark, documents))
    overlap = find_overlap(
        docs,
        with_conflicting_columns(make_benchmark_df(spark, items)),
        5,
        block_bytes=block_bytes,
    )
    assert findings(overlap) == sort_rows(
        brute_force_contamination(documents, items, 5)
    )

    matches = dict(
        overlap.filter("doc_id < 150 and longest_match.length >= 5")[
            "doc_id", "longest_match"
        ].collect()
    )
    for doc_id, text in documents[:150]:
        matchers = [
            SequenceMatcher(None, split_words(text), split_words(item))
            for _, item in items
        ]
        longest = max(matcher.find_longest_match().size for matcher in matchers)
        assert (matches[doc_id].length if doc_id in matches else None) == (
            longest if longest >= 5 else None
        )


@pytest.mark.parametrize(
    "item",
    [generate_text(1, 100_000), "again " * 100_000],
    ids=["varied", "repetitive"],
)
def test_very_long_benchmark_item_is_fully_matched(spark, item):
    result = find_overlap(
        make_documents_df(spark, [(1, f"before {item} {item}")]),
        make_benchmark_df(spark, [(1, item)]),
    ).first()
    assert (result.n_words, result.n_hit, tuple(result.longest_match)) == (
        200_001,
        200_000,
        (100_000, "1", 0, 1),
    )


def test_finds_longest_match_and_offsets_in_very_long_text(spark):
    item = split_words(generate_text(1, 80))
    text = " ".join(
        [*item[:20], generate_text(2, 400_000), *item[30:75], "then", *item[5:19]]
    )
    docs = make_documents_df(spark, [(1, text), (2, " ".join(item[:12]))])
    overlap = find_overlap(docs, make_benchmark_df(spark, [(9, " ".join(item))]))
    rows_by_id = {row.doc_id: row for row in overlap.collect()}
    assert tuple(rows_by_id[1].longest_match) == (45, "9", 30, 400_020)
    assert (rows_by_id[1].n_hit, rows_by_id[1].contaminated) == (79, False)
    assert rows_by_id[2].longest_match is None


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    documents = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (None, item),
        (3, item),
        (3, "clean"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, documents + EDGE_CASE_ROWS)
    )
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert decontaminated.columns == docs.columns
    assert rows(decontaminated.select("doc_id", "text")) == sort_rows(
        [documents[1], documents[4], *EDGE_CASE_ROWS]
    )


def test_empty_tables(spark):
    assert findings(
        find_overlap(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, 2, [], [], False)]
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
