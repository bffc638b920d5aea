"""End-to-end stage and query tests on a synthetic corpus with low-quality text, duplicates, contamination and PII."""

import os
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import length

import corpus_pipeline
from logloom.llm import queries
from logloom.llm.language_model import score_texts, train_language_model
from logloom.llm.stages import keep_good_quality
from logloom.llm.tables import read_corpus_table
from logloom.llm.toxicity import ToxicityModel
from logloom.sources import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
CLEAN_DOCS = [(n, generate_text(n, 60 + 40 * n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(40, 52)
]
BENCHMARK_ITEM = generate_text(60, 30)
DUPLICATE_DOCS = [
    (61, CLEAN_DOCS[3][1]),
    (62, f"{CLEAN_DOCS[39][1]} again"),
    CLEAN_DOCS[5],
]
CONTAMINATED_DOC = (63, f"{generate_text(63)} {BENCHMARK_ITEM}")
PII_DOC = (64, f"{generate_text(64)} ann@example.org {generate_text(65)}")


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    docs = make_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
            (70, None),
            (71, ""),
        ],
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS]
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_produces_expected_rows_and_preserves_clean_documents(
    spark, planted
):
    docs = original = read_corpus_table(spark, planted, "documents")
    redacted_doc = (PII_DOC[0], PII_DOC[1].replace("ann@example.org", "[EMAIL]"))
    remaining_by_stage = [
        [*DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC],
        [CONTAMINATED_DOC, PII_DOC],
        [PII_DOC],
        [redacted_doc],
    ]
    for (name, stage), remaining in zip(
        corpus_pipeline.STAGES, remaining_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, planted), name)
        assert docs.dtypes == original.dtypes
        assert rows(docs.select("doc_id", "text", "n_chars")) == sorted(
            (*doc, len(doc[1])) for doc in CLEAN_DOCS + remaining
        )
    packed = corpus_pipeline.run(spark, planted)
    assert rows(packed.filter("piece = 0").select("doc_id")) == rows(
        docs.select("doc_id")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *CLEAN_DOCS[:9]])
    )
    expected_count = {"quality": 16, "near_duplicates": 16}.get(name, 19)
    assert len(stage(spark, docs, planted).collect()) == expected_count
    assert stage(spark, docs.limit(0), planted).collect() == []


def test_unlabelled_batch_is_filtered_by_model_trained_on_stored_corpus(spark, planted):
    batch = make_documents_df(
        spark,
        [
            (500, generate_text(500)),
            (501, generate_text(501).upper().replace(" ", "!! ")),
            (502, generate_text(502, 900)),
        ],
    )
    assert rows(keep_good_quality(spark, batch, planted).select("doc_id")) == [
        (500,),
        (502,),
    ]


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        df = with_conflicting_columns(read_corpus_table(spark, sample_data, name))
        df.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", queries.QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert queries.QUERIES[name](spark, empty_corpus).collect() == []


def test_task_retries_do_not_change_results(spark, planted):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def collect_results(docs):
        pieces = queries.pack_sequences(spark, docs, planted)
        return rows(pieces), rows(score_texts(docs, train_language_model(docs)))

    baseline_docs = make_documents_df(spark, CLEAN_DOCS).coalesce(2)
    assert collect_results(
        baseline_docs.mapInArrow(fail_on_first_attempt, baseline_docs.schema)
    ) == collect_results(baseline_docs)


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (ToxicityModel().findings, pa.array(["fine words"]))
    )
    program = "import pickle, sys; function, texts = pickle.load(sys.stdin.buffer); function(texts)"
    env_without_package = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", program],
        input=pickled_task,
        cwd=tmp_path,
        env=env_without_package,
        check=True,
    )
