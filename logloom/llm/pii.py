"""Detect personal data (PII) by bootstrapping from the contexts of identifiers with well-known formats.

Emails, addresses, cards, phones and credentials in their standard formats are the seeds. The words around each
seed and each identifier-like candidate form lexical patterns. Confidence is then propagated through the bipartite
graph of patterns and values, following Agichtein and Gravano, "Snowball" (2000): a pattern is trusted if most of
its values are, and a value is trusted if it occurs in a trusted pattern. Only the DataFrame API is used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    least,
    left,
    lit,
    ln,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    right,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from logloom.llm.documents import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    doc_join_condition,
    key_columns,
)
from logloom.llm.identifiers import CANDIDATE_PATTERN, SEED_PATTERNS, IdentifierPattern
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize

_CONTEXT_CHARS = 48
# Match one or two words before or after a value, including the punctuation in between.
_WORD_BEFORE = r"(?<!\pL)\pL++\PL*+\z"
_WORDS_BEFORE = r"(?<!\pL)\pL++\PL++\pL++\PL*+\z"
_WORD_AFTER = r"^\PL*+\pL++"
_WORDS_AFTER = r"^\PL*+\pL++\PL++\pL++"


@dataclass(frozen=True)
class BootstrapConfig:
    """A trusted pattern needs ``min_support`` known values and ``min_confidence``. Fewer ``steps`` limit drift."""

    seeds: Sequence[IdentifierPattern] = SEED_PATTERNS
    min_support: int = 3
    min_confidence: float = 0.6
    steps: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per detected PII span.

    Columns are ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``byte_start``, ``value``, ``confidence`` and
    ``is_seed``. Positions are zero-based code point offsets, end exclusive; ``byte_start`` is the UTF-8 byte offset.
    Seeds of different kinds may overlap and are all kept; discovered spans never overlap a seed. Null and empty texts
    have no spans. Rows are deduplicated by id and text, null ids are allowed, and other columns are ignored.
    """
    mentions = materialize(_extract_mentions(docs, config.seeds), "mentions")
    is_seed = col("kind").isNotNull()
    discovered = join_lookup(
        mentions.filter(~is_seed).drop("kind"),
        discover_values(mentions, config),
        "value",
    )
    seeds = mentions.filter(is_seed).withColumns(
        {"confidence": lit(1.0), "is_seed": lit(True)}
    )
    spans = seeds.unionByName(discovered.withColumn("is_seed", lit(False)))
    return spans.select(
        *DOC_KEY_COLUMNS,
        "kind",
        "start",
        "end",
        "byte_start",
        "value",
        "confidence",
        "is_seed",
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping spans merge under the first label.

    All rows and other columns are preserved, and texts without spans, including nulls, are unchanged. In a text
    with spans, invalid UTF-8 bytes become U+FFFD.
    """
    span_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("byte_start", "kind")
    byte_end = col("byte_start") + octet_length("value")
    prev_end = zeroifnull(
        F.max(byte_end).over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    label = concat(lit("["), upper("kind"), lit("]"))
    # Each edit holds the byte range to keep before a span and the label that follows it.
    edit_struct = struct(
        "covered",
        (col("byte_start") - col("covered")).alias("kept"),
        label.alias("label"),
    )
    edits = (
        spans.withColumn("covered", prev_end)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(
                collect_list(when(col("byte_start") >= col("covered"), edit_struct))
            ).alias("edits"),
            F.max(byte_end).alias("rest"),
        )
    )
    edits = materialize(edits, "edits")
    n_edits = edits.agg(zeroifnull(F.sum(F.size("edits")))).first()[0]

    def apply_edits(text_bytes: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            return substring(
                text_bytes, (start + 1).cast("int"), length.cast("int")
            ).cast("string")

        parts = transform(
            edits["edits"],
            lambda edit: concat(slice_text(edit.covered, edit.kept), edit.label),
        )
        return concat(
            array_join(parts, ""), slice_text(edits["rest"], F.length(text_bytes))
        )

    # Byte offsets resolve in constant time, unlike character offsets. The one-element array casts the text only once.
    text = transform(array(make_valid_utf8(docs["text"]).cast("binary")), apply_edits)[
        0
    ]
    text = when(edits["edits"].isNull(), docs["text"]).otherwise(text)
    # Scale the broadcast size estimate, as an edit is several times larger than a key alone.
    joined = docs.join(
        broadcast_if_small(edits, 4 * n_edits), doc_join_condition(edits, docs), "left"
    )
    return joined.withColumn("text", text).drop(
        *[edits[name] for name in edits.columns]
    )


def discover_values(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and all values bootstrapped from their patterns.

    The graph has one edge per distinct pattern and value, so duplicate texts add no weight. A value keeps the first
    kind assigned to it; ties go to the alphabetically last kind.
    """
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct(),
        "patterns",
    )
    seeds = (
        mentions.filter(col("kind").isNotNull())
        .groupBy("value")
        .agg(F.max("kind").alias("kind"))
    )
    known_values = materialize(seeds.withColumn("confidence", lit(1.0)), "values")
    n_values = edges.select("value").distinct().count()
    for _ in range(config.steps):
        patterns = materialize(
            select_trusted_patterns(edges, known_values, n_values, config), "trusted"
        )
        if patterns.isEmpty():
            break
        candidates = join_lookup(
            join_lookup(edges, patterns, "pattern"),
            known_values.select("value"),
            "value",
            how="anti",
        )
        # A value's patterns overlap and are not independent evidence, so use only the highest-confidence one.
        best = candidates.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        new_values = materialize(
            best.select("value", "best.kind", "best.confidence"), "values"
        )
        if new_values.isEmpty():
            break
        known_values = known_values.union(new_values)
    return known_values


def select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, n_values: int, config: BootstrapConfig
) -> DataFrame:
    """Return each trusted ``pattern``, its most common ``kind`` and ``confidence`` (weighted share of known values).

    Among thousands of patterns, some match only identifiers by chance. The kind must therefore also be more frequent
    in the pattern than among all ``n_values``, by a log-likelihood ratio that allows for multiple comparisons.
    """
    aggregations = [count("*").alias("support"), F.sum("confidence").alias("weight")]
    top_kind = F.max(when(col("kind").isNotNull(), struct("support", "kind"))).alias(
        "commonest"
    )
    patterns = (
        join_lookup(edges, known_values, "value", how="left")
        .groupBy("pattern", "kind")
        .agg(*aggregations)
        .groupBy("pattern")
        .agg(top_kind, F.sum("support").alias("size"), F.sum("weight").alias("weight"))
        .select("*", "commonest.*")
    )
    # Cap the base rate so that a dominant kind is tested as if there were four equally common kinds.
    base_rates = known_values.groupBy("kind").agg(
        least(count("*") / max(n_values, 1), lit(0.25)).alias("chance")
    )
    support = col("support")
    size = col("size")
    base_rate = col("chance")
    log_likelihood_ratio = support * ln(support / size / base_rate) + zeroifnull(
        (size - support) * ln((1 - support / size) / (1 - base_rate))
    )
    return (
        # Safe to broadcast: there is only one row per kind.
        patterns.join(broadcast(base_rates), "kind")
        .filter(
            (support >= config.min_support)
            & (support > size * base_rate)
            & (log_likelihood_ratio >= math.log1p(n_values))
        )
        .select("pattern", "kind", (col("weight") / size).alias("confidence"))
        .filter(col("confidence") >= config.min_confidence)
    )


def _extract_mentions(docs: DataFrame, seeds: Sequence[IdentifierPattern]) -> DataFrame:
    """Extract all seeds, plus candidates (null ``kind``) that overlap no seed, with offsets and ``patterns``."""
    id_patterns = [*seeds, CANDIDATE_PATTERN]
    text = col("text")

    def extract_matches(id_pattern: IdentifierPattern) -> Column:
        values = regexp_extract_all(text, lit(id_pattern.pattern), 0)
        gaps = split(text, id_pattern.pattern)
        segments = struct(values.alias("values"), gaps.alias("gaps"))
        return when(reduce(or_, map(text.contains, id_pattern.clues)), segments)

    before = col("cut.gaps")[col("index")]
    after = col("cut.gaps")[col("index") + 1]
    matches = (
        docs.select(*key_columns(), make_valid_utf8(text).alias("text"))
        .select(
            *DOC_KEY_COLUMNS, array(*map(extract_matches, id_patterns)).alias("cuts")
        )
        .select(*DOC_KEY_COLUMNS, posexplode_outer("cuts").alias("form", "cut"))
        .select("*", posexplode("cut.values").alias("index", "value"))
        .select(
            *DOC_KEY_COLUMNS,
            "form",
            "index",
            "value",
            (F.length(before) + F.length("value")).alias("chars"),
            (octet_length(before) + octet_length("value")).alias("bytes"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(after, lit(_CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .repartition(*DOC_KEY_COLUMNS)
    )
    running_window = Window.partitionBy(*DOC_KEY_COLUMNS, "form").orderBy("index")
    is_valid = reduce(
        or_,
        [
            (col("form") == i) & id_pattern.is_valid(col("value"))
            for i, id_pattern in enumerate(id_patterns)
        ],
    )
    spans = matches.withColumns(
        {
            "kind": array(
                *[lit(id_pattern.kind).cast("string") for id_pattern in id_patterns]
            )[col("form")],
            "end": F.sum("chars").over(running_window),
            "start": F.sum("chars").over(running_window) - F.length("value"),
            "byte_start": F.sum("bytes").over(running_window) - octet_length("value"),
        }
    ).filter(is_valid)

    is_seed = col("kind").isNotNull()
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS)
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (
        (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    return (
        spans.withColumn("overlaps", overlaps)
        .filter(is_seed | ~col("overlaps"))
        .select(
            *DOC_KEY_COLUMNS,
            "kind",
            "start",
            "end",
            "byte_start",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns, e.g. ``call me on <>``, normalising case, digits and whitespace."""

    def extract_context(side: str, pattern: str) -> Column:
        normalised = regexp_replace(
            regexp_replace(lower(side), r"\s+", " "), "[0-9]+", "0"
        )
        return regexp_substr(normalised, lit(pattern))

    placeholder = lit("<>")
    word_before = extract_context("before", _WORD_BEFORE)
    word_after = extract_context("after", _WORD_AFTER)
    patterns = array(
        concat(word_before, placeholder),
        concat(extract_context("before", _WORDS_BEFORE), placeholder),
        concat(word_before, placeholder, word_after),
        concat(placeholder, extract_context("after", _WORDS_AFTER)),
    )
    return array_compact(patterns)
