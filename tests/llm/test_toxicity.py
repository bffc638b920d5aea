"""Toxicity scoring tests. The insults and threats are synthetic examples that exercise the grammar rules."""

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm.queries import toxicity_scores
from logloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows

UNTRAINED_MODEL = ToxicityModel()


def findings(text, model=UNTRAINED_MODEL):
    return model.findings(pa.array([text])).to_pylist()[0]


@pytest.mark.parametrize(
    "text, weight",
    [
        ("What a day.", 0),
        ("What an IDIOT.", 1),
        ("A total idiot.", 1.5),
        ("You are an idiot.", 2),
        ("What an idiot you are.", 2),
        ("You came. An idiot left.", 1),
        ("You aren’t an idiot.", 0.1),
        ("You are not not an idiot.", 2),
        ("It is not late, you idiot.", 2),
        ("Never mind what the old idiot thinks.", 1),
        ("I will kill you.", 3),
        ("Kill yourself!", 3),
        ("I will never hurt you.", 0.1),
        ("We will kill the process.", 0),
        ("The stairs can hurt you.", 0),
        ("He said you are an idiot.", 0.1),
        ("She wrote, “Leave. I will kill you.” You moron!", 2.1),
        ("He said hello but you are an idiot.", 2),
        ('He said "hello\nYou idiot', 2),
    ],
)
def test_clause_weights_follow_grammar_rules(text, weight):
    assert findings(text)["evidence"] == pytest.approx(weight)
    assert (findings(text)["score"] >= 0.3) == (weight >= 1)


def test_classifies_held_out_documents(spark, large_data):
    scored = toxicity_scores(spark, large_data).collect()
    assert len(scored) == len(read_table_rows(large_data, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    predictions = {row.doc_id: row.predicted for row in scored if row.held_out}
    labels = [
        row
        for row in read_table_rows(large_data, "labels", "doc_id", "toxic", "quality")
        if row[0] in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic, _ in labels if not toxic])
        < 0.01
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic, _ in labels if toxic]) >= 0.95
    )
    # Some low-quality documents are labelled toxic but no longer contain an insult, so require higher recall on prose.
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, toxic, quality in labels
                if toxic and quality
            ]
        )
        > 0.98
    )


def test_fit_learns_words_and_stems_and_drops_benign_seed_terms(spark):
    clean = [(f"{generate_text(n, 30)} trash day", 0) for n in range(400)]
    toxic = [
        (
            f"{generate_text(n, 9)} zorch {generate_text(n + 99, 9)} glimp{chr(97 + n % 26)}",
            1,
        )
        for n in range(500, 530)
    ]
    duplicates = [("the quaint zorch of harbours", 1)] * 30
    model = fit_toxicity_model(
        spark.createDataFrame(
            [*clean, *toxic, *duplicates, (None, 1)], "text string, label int"
        )
    )
    expected = {
        "You zorch": 2,
        "not a zorch": 0.1,
        "glimpiest": 1,
        "zorchid": 0,
        "trash": 0,
        "quaint": 0,
        "idiot": 1,
    }
    assert {
        text: findings(text, model)["evidence"] for text in expected
    } == pytest.approx(expected)


def test_scores_edge_case_rows_and_end_of_long_document(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, f"{generate_text(1, 400_000)}. Moron. You total idiot"),
            ],
        )
    )
    scored_df = score_toxicity(docs_df, UNTRAINED_MODEL)
    assert scored_df.filter("score between 0 and 0.1").count() == len(EDGE_CASE_ROWS)
    flagged_df = scored_df.filter("score > 0.3").select(
        "doc_id", "n_clauses", "worst_clause"
    )
    assert rows(flagged_df) == [(1, 2, "you total idiot")]


def test_empty_tables(spark):
    model = fit_toxicity_model(spark.createDataFrame([], "text string, label int"))
    assert model.weights == UNTRAINED_MODEL.weights
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
