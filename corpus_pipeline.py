"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, mask PII and pack."""

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import stages
from logloom.llm.tables import read_corpus_table
from logloom.sources.scratch import materialize

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed position of each remaining chunk.

    Each stage's output is materialized as Parquet in the shared directory and read back by the next stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
