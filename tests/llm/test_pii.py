"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from logloom.llm.pii import BootstrapConfig, find_personal_data, redact
from logloom.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_standard_formats_match_reference_rules(spark, sample_data):
    texts = dict(read_table_rows(sample_data, "documents", "doc_id", "text"))
    actual = personal_data(spark, sample_data).collect()
    assert len(actual) == len(texts) and any(row.n_card for row in actual)
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans


def test_concatenated_fragments_match_reference_rules(spark):
    fragments = [
        "4111 1111 1111 1111",
        "+44 20",
        "7946-0958",
        "10.0.0.255",
        "256",
        "001",
        "0",
        "a@b.c",
        "_d",
        "@",
        "😀",
    ]
    fragments += [".", ".", " ", "-", "+", "(", "\n", "1.2.3", "x.y"]
    rng = random.Random(0)
    documents = [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(800)
    ] + EDGE_CASE_ROWS
    spans = find_personal_data(
        with_conflicting_columns(make_documents_df(spark, documents)),
        BootstrapConfig(steps=0),
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in documents
        for span in reference_pii_spans(text)
    ]
    assert rows(
        spans.filter("is_seed").select("doc_id", "kind", "start", "end")
    ) == sort_rows(expected)
    assert {span[1] for span in expected} == set(REFERENCE_PII_RULES)


def test_handles_long_repetitive_text_and_many_spans(spark):
    repetitive_text = " x ".join(
        [
            "a" * 300_000,
            "1" * 300_000,
            "1 " * 100_000,
            "a." * 100_000,
            "+1" + " " * 100_000,
            "é a@b.c",
        ]
    )
    docs = make_documents_df(spark, [(1, repetitive_text), (2, "é a@b.c " * 30_000)])
    redacted = dict(redact(docs, find_personal_data(docs)).collect())
    assert redacted == {
        1: repetitive_text.replace("a@b.c", "[EMAIL]"),
        2: "é [EMAIL] " * 30_000,
    }


def test_bootstrapping_iteratively_discovers_new_identifiers_from_seeds(spark):
    numbers = [f"555-01{n:02d}" for n in range(12)]
    phrases = [f"please call me on +1 202 555 01{n:02d}" for n in range(60)]
    phrases += [f"or call me on {number}" for number in numbers] + [
        f"hotline: {number}" for number in numbers
    ]
    phrases += ["hotline: 0800-FLOWERS"]
    phrases += [f"write to user{n}@example.org" for n in range(20)] + [
        "write to ann [at] example [dot] org"
    ]
    phrases += [f"see order A-{n}000" for n in range(30)] + [
        "see order +1 202 555 0199"
    ]
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 9)} {phrase} {generate_text(-n - 1, 9)}")
            for n, phrase in enumerate(phrases)
        ],
    )

    def discover_identifiers(steps):
        spans = find_personal_data(docs, BootstrapConfig(steps=steps)).filter(
            "not is_seed"
        )
        return set(rows(spans.select("kind", "value")))

    expected_first_step = {("email", "ann [at] example [dot] org")} | {
        ("phone", number) for number in numbers
    }
    assert discover_identifiers(1) == expected_first_step
    assert discover_identifiers(4) == expected_first_step | {("phone", "0800-FLOWERS")}


def test_pattern_can_match_multiple_pii_kinds(spark):
    values = (
        [f"u{n}@example.org" for n in range(22)]
        + [f"+1 202 555 01{n:02d}" for n in range(20)]
        + ["@ann_lee"]
    )
    spans = find_personal_data(
        make_documents_df(
            spark, [(n, f"Contact: {value}") for n, value in enumerate(values)]
        )
    )
    assert rows(spans.filter("not is_seed").select("kind", "value", "confidence")) == [
        ("email", "@ann_lee", 42 / 43)
    ]


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    documents = [(n, "mail to ann@example.org today") for n in range(50)] + [
        (99, "mail to room-1234 today")
    ]
    assert (
        find_personal_data(make_documents_df(spark, documents))
        .filter("not is_seed")
        .isEmpty()
    )


def test_redaction_changes_only_detected_spans(spark):
    cases = {
        "😀 ann@example.org, 10.0.0.1 é": "😀 [EMAIL], [IP] é",
        "+4222222222222 is both": "[PHONE] is both",
        "1.2.3.4@example.org 999.1.1.1": "[EMAIL] 999.1.1.1",
        'password=hunter2hunter2 token = "0123abcd4567" secret: ingredients': (
            'password=[SECRET] token = "[SECRET]" secret: ingredients'
        ),
        f"key AKIA{'X' * 16}.": "key [SECRET].",
    }
    documents = [
        (doc_id, text) for text in cases for doc_id in (1, 1, None)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(make_documents_df(spark, documents))
    redacted = redact(docs, find_personal_data(docs))
    assert redacted.columns == docs.columns
    assert rows(redacted.select("doc_id", "text")) == sort_rows(
        (i, cases.get(text, text)) for i, text in documents
    )


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    raw = spark.createDataFrame(
        [(1, b"\xff \xe2\x82 ann@example.org end")], "doc_id long, text binary"
    )
    docs = raw.withColumn("text", raw.text.cast("string"))
    assert rows(redact(docs, find_personal_data(docs))) == [
        (1, "\ufffd \ufffd [EMAIL] end")
    ]


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert redact(docs, find_personal_data(docs)).collect() == []
