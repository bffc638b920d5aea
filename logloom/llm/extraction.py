"""Extract the main text of web pages by finding the token span with the maximum total weight.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation"
(2009). A word's weight is the probability that words with its feature are main text (positive). A tag's weight is
the log probability that tags with its feature fall within the main text (negative). Both probabilities are
estimated from labelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8

from logloom.llm.markup import (
    LANDMARKS,
    LISTS_AND_TABLES,
    TEXT_BLOCKS,
    Token,
    tokenize_page,
)
from logloom.llm.words import iter_text_chunks, make_text_udf

# Maps each feature to its (main text, total) token counts across the labelled pages.
FeatureCounts = Mapping[str, tuple[int, int]]

# Prior probabilities, and the strength of the prior as a token pseudocount.
_PRIOR_PROBABILITIES = {
    **{
        f"{kind}:{name}": 0.95
        for kind in ("word", "tag")
        for name in [*TEXT_BLOCKS, "inline"]
    },
    **{f"{kind}:{name}": 0.8 for kind in ("word", "tag") for name in LISTS_AND_TABLES},
    **{
        "word:link": 0.15,
        "tag:link": 0.6,
        "word:furniture": 0.001,
        "word": 0.7,
        "tag": 0.2,
    },
}
_PRIOR_TOKENS = 50
# Upweight headlines (they are short) and landmarks (they separate whole regions). Downweight boilerplate tags,
# since a single ad inside an article contains many of them.
_WEIGHT_MULTIPLIERS = {
    "word:h1": 3,
    "tag:furniture": 0.05,
    **{f"tag:{name}": 50 for name in LANDMARKS},
}
_TAG_PROBABILITY_RANGE = (0.05, 0.99)
_BOILERPLATE_WORD_FEATURE = "word:furniture"


def count_features(pages: DataFrame, label: str | None = None) -> FeatureCounts:
    """Count token features in the ``html`` of all labelled pages. The result has only about a hundred features.

    The ``label`` column holds each page's ground-truth main text, one line per block. Without a label, a page
    with exactly one ``<article>``, or failing that one ``<main>``, uses that element as its main text. Being inside
    these elements is not a feature, so the counts generalize to pages without them.
    """
    ground_truth = make_valid_utf8(label) if label else lit(None).cast("string")
    labelled_df = pages.select(
        make_valid_utf8("html").alias("html"), ground_truth.alias("truth")
    )
    counts_df = labelled_df.mapInArrow(
        _count_batch_features, "feature string, inside long, total long"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("inside"), F.sum("total")).collect()
    return {
        feature: (main_count, total_count)
        for feature, main_count, total_count in totals
    }


def extract_main_text(
    pages: DataFrame, counts: FeatureCounts, output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the main text of the full ``html``, one line per block.

    The highest-scoring span is expanded to block boundaries, and boilerplate within it (ads, forms, etc.) is
    removed. Character references are decoded and whitespace is normalized. Null, empty and boilerplate-only pages
    yield ''. Ties go to the first span. Rows are processed independently, so duplicates and null ids are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        get_weight = cache(lambda feature: feature_weight(feature, counts))
        texts = []
        for page in batch.to_pylist():
            tokens = tokenize_page(page or "")
            start, end = find_max_subarray(
                token.size * get_weight(token.feature) for token in tokens
            )
            texts.append(
                "\n".join(
                    text
                    for block_start, block_end, text in _iter_text_blocks(tokens)
                    if block_start < end and block_end > start
                )
            )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        output_col, make_text_udf(extract_batch, "string")(make_valid_utf8("html"))
    )


def feature_weight(feature: str, counts: FeatureCounts) -> float:
    kind = feature.partition(":")[0]
    main_count, total_count = counts.get(feature, (0, 0))
    prob = (
        main_count
        + _PRIOR_TOKENS * _PRIOR_PROBABILITIES.get(feature, _PRIOR_PROBABILITIES[kind])
    ) / (total_count + _PRIOR_TOKENS)
    min_prob, max_prob = _TAG_PROBABILITY_RANGE
    return _WEIGHT_MULTIPLIERS.get(feature, 1) * (
        prob if kind == "word" else math.log(min(max(prob, min_prob), max_prob))
    )


def find_max_subarray(weights: Iterable[float]) -> tuple[int, int]:
    """Return (start, end) of the maximum-sum subarray (Kadane's algorithm), which is empty if no weight is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, weight in enumerate(weights):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += weight
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, text) for each block that contains non-boilerplate words."""
    boundaries = [
        -1,
        *(index for index, token in enumerate(tokens) if token.ends_block),
        len(tokens),
    ]
    for prev_end, end in pairwise(boundaries):
        if end - prev_end > 1:
            fragments = (
                token.text if token.feature != _BOILERPLATE_WORD_FEATURE else " "
                for token in tokens[prev_end + 1 : end]
            )
            if words := "".join(fragments).split():
                yield prev_end + 1, end, " ".join(words)


def _find_main_blocks(
    tokens: Sequence[Token], ground_truth: str | None
) -> list[range] | None:
    """Return the token index ranges of the main text blocks, or None if the page is unlabelled."""
    blocks = list(_iter_text_blocks(tokens))
    if ground_truth is not None:
        lines = {" ".join(line.split()) for line in ground_truth.split("\n")}
        return [range(start, end) for start, end, text in blocks if text in lines]
    landmarks = {tokens[start].landmark for start, _, _ in blocks} - {None}
    candidates = [
        landmark for landmark in landmarks if landmark[0] == "article"
    ] or list(landmarks)
    if len(candidates) != 1:
        return None
    return [
        range(start, end)
        for start, end, _ in blocks
        if tokens[start].landmark == candidates[0]
    ]


def _count_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    main_counts, total_counts = Counter(), Counter()
    for batch in batches:
        pages = (
            page
            for chunk in iter_text_chunks(batch["html"])
            for page in chunk.to_pylist()
        )
        for page, ground_truth in zip(pages, batch["truth"], strict=True):
            tokens = tokenize_page(page or "")
            if (blocks := _find_main_blocks(tokens, ground_truth.as_py())) is None:
                continue
            main_indices = {index for block in blocks for index in block}
            main_span = range(blocks[0].start, blocks[-1].stop) if blocks else ()
            for index, token in enumerate(tokens):
                total_counts[token.feature] += token.size
                if (
                    index in (main_indices if token.text else main_span)
                    and token.feature != _BOILERPLATE_WORD_FEATURE
                ):
                    main_counts[token.feature] += token.size
    if total_counts:
        rows = [
            {
                "feature": feature,
                "inside": main_counts[feature],
                "total": total_counts[feature],
            }
            for feature in total_counts
        ]
        yield pa.RecordBatch.from_pylist(rows)
