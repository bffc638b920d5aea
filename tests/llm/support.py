"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

_SYLLABLES = "ba be bo da di ka ko la le li ma mi na no pa ra ri sa so ta tu va".split()
_STOP_WORDS = "the of and to a in is it on for".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label fingerprint group count text_hash kind start end value edits rest item row offset found n_words "
    "length piece sequence_id part role_ rank tokens"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "x"),
    (904, "Ünïcödé 😀 İstanbul ΣΑΣ\x00 end "),
    (None, "a text without an id"),
    (905, "a row that comes twice"),
    (905, "a row that comes twice"),
    (906, "two texts under"),
    (906, "one and the same id, oddly enough"),
]


def generate_text(seed, n_words=120):
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else rare_word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(words)


def make_documents_df(spark, rows):
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "dotted.name"]
            if name not in df.columns
        }
    )


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def connect_corpus_duckdb(data_dir):
    """Return a DuckDB connection with ``documents`` and precomputed ``id_checksums``, as DuckDB lacks CRC-32."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    ids = [doc_id for (doc_id,) in read_table_rows(data_dir, "documents", "doc_id")]
    checksums = [zlib.crc32(str(doc_id).encode()) for doc_id in ids]
    connection.execute(
        f"CREATE TABLE id_checksums AS SELECT unnest({ids}) AS doc_id, unnest({checksums}) AS crc32"
    )
    return connection
