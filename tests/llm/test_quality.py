import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from logloom.llm.documents import join_labels
from logloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from logloom.llm.queries import quality_scores
from logloom.llm.tables import label_is_held_out, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def junk(seed):
    # Generate low-quality text by corrupting prose in one of three ways.
    words = generate_text(seed).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        sorted(words[:4] * 30),
    ]
    return " ".join(corrupted_variants[seed % 3])


EXAMPLES = [(generate_text(seed, 20 + 5 * seed), 1) for seed in range(60)] + [
    (junk(seed), 0) for seed in range(30)
]


def make_examples_df(spark, examples):
    return spark.createDataFrame(examples, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(make_examples_df(spark, EXAMPLES))


def test_classifies_held_out_documents_accurately(spark, large_data):
    true_labels = dict(read_table_rows(large_data, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, large_data).collect()
    assert len(scored) == len(read_table_rows(large_data, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    read_corpus_table(spark, sample_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(label_is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = read_corpus_table(spark, sample_data, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)).collect(),
        quality_scores(spark, sample_data).collect(),
    )


def test_log_density_matches_gaussian_with_covariance_shrinkage(model):
    statistics = compute_text_statistics(pa.array([text for text, _ in EXAMPLES]))
    good, bad = statistics[:60], statistics[60:]
    pooled = (61 * np.cov(good.T, bias=True) + 31 * np.cov(bad.T, bias=True)) / 92
    covariance = 0.95 * (
        0.7 * np.cov(good.T, bias=True) + 0.3 * pooled
    ) + 0.05 * np.diag(statistics.var(0) + 1e-4)
    centred = statistics - good.mean(0)
    distances = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)
    expected = np.log(61 / 92) - np.linalg.slogdet(covariance)[1] / 2 - distances / 2
    assert model.good.log_density(statistics) == pytest.approx(expected)


def test_all_edge_case_rows_are_scored(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 400_000))])
    )
    scored = score_quality(docs, model).select("doc_id", "score").collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored if row.doc_id in (900, 901, 902)] == [0, 0, 0]


def test_drops_document_with_low_quality_suffix(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (1, generate_text(100, 300)),
                (2, f"{generate_text(100, 300)} {junk(99) * 9}"),
            ],
        )
    )
    filtered = drop_low_quality(docs, model, 0.7)
    assert filtered.columns == docs.columns
    assert rows(filtered.select("doc_id")) == [(1,)]


@pytest.mark.parametrize(
    "examples, expected", [([], 0.5), (EXAMPLES[:8], 0.9), (EXAMPLES[-3:], 0.2)]
)
def test_score_falls_back_to_prior_when_class_is_missing(spark, examples, expected):
    model = fit_quality_model(make_examples_df(spark, examples))
    assert score_quality(
        make_documents_df(spark, [(1, "some words")]), model
    ).first().score == pytest.approx(expected)
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("examples", [[], EXAMPLES[:1], EXAMPLES[-3:]])
def test_drops_only_blank_texts_when_class_is_missing(spark, caplog, examples):
    docs = make_documents_df(spark, [(1, generate_text(1)), (2, " "), (3, None)])
    filtered = drop_low_quality(
        docs, fit_quality_model(make_examples_df(spark, examples)), 0.7
    )
    assert rows(filtered.select("doc_id")) == [(1,)]
    assert "both good texts and junk" in caplog.text


def test_labels_are_validated_deduplicated_and_capped(spark):
    docs = make_documents_df(spark, [(n, f"text {n}") for n in range(6)])
    label_rows = [(0, 1), (0, 1), (1, None), (None, 1), (2, 7), (3, 0), (4, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    assert rows(join_labels(docs, labels)) == [
        ("text 0", 1),
        ("text 3", 0),
        ("text 4", 1),
    ]
    assert join_labels(docs, labels, max_labels=2).count() == 2
