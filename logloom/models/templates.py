"""Infer URI templates such as ``/news/{name}/{id}.html?from={value}`` from traffic.

An all-digit path segment becomes ``{number}``, and one containing some digits becomes ``{id}``. Any other word
is compared with those in the same slot: the same section, depth and segment type (directory or file). If
requests are spread over many words, the slot is a variable ``{name}`` and only high-traffic file names stay
literal. Otherwise its common words are static segments and stay literal, while rare ones, mostly typos, are
replaced with a placeholder. Common file extensions and query parameter names are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    get,
    greatest,
    left,
    length,
    lit,
    ln,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from logloom.functions.columns import prevent_filter_pushdown
from logloom.functions.requests import (
    byte_total,
    is_http_error,
    is_server_error,
    not_found_count,
    path,
    request_count,
    sum_columns,
)
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize

_FILE_EXTENSION_PATTERN = r"\.[A-Za-z][A-Za-z0-9]{0,4}\z"

# Minimum request share and count for a word to be common in its slot, or an extension across the site.
_MIN_COMMON_SHARE = 0.0005
_MIN_COMMON_REQUESTS = 5
# A high-traffic file name needs this request count and share of site traffic. It also needs either _LARGE_SHARE of
# its slot's requests, or _FAIR_SHARE of them and _MANY_TIMES the average count of the slot's common words.
_BUSY_REQUESTS, _BUSY_SITE_SHARE = 20, 0.001
_LARGE_SHARE = 0.02
_FAIR_SHARE = 0.005
_MANY_TIMES = 5

# The prefix a rare template retains at each rollup level: its directory, then its section, then nothing.
_PARENT_PATH_PATTERNS = (r"^[^?]*/", r"^/[^/?]*+/", "^")


def endpoint_templates(
    log: DataFrame, max_sections: float = 50, max_choices: float = 3
) -> DataFrame:
    """Aggregate traffic and errors per template, with its endpoint count and most requested endpoint as ``example``.

    Low-traffic templates are rolled up into the nearest parent with enough requests, such as ``/news/{other}``.
    """
    endpoints = log.groupBy("endpoint").agg(
        request_count(),
        byte_total(),
        not_found_count(),
        count_if(is_server_error()).alias("server_errors"),
        count_if(is_http_error()).alias("failures"),
    )
    templates = with_template(
        materialize(endpoints, "endpoints"), max_sections, max_choices
    ).withColumns(
        {"endpoints": lit(1), "example": struct(-col("requests"), "endpoint")}
    )
    metric_cols = ["endpoints", "requests", "bytes", "not_found", "server_errors"]
    template = col("template")
    is_rare = col("requests") < _MIN_COMMON_REQUESTS
    parents = [
        concat(regexp_extract(template, pattern, 0), lit("{other}"))
        for pattern in _PARENT_PATH_PATTERNS
    ]
    for group_key in [
        template,
        *(when(is_rare, parent).otherwise(template) for parent in parents),
    ]:
        grouped = templates.groupBy(group_key.alias("template"))
        templates = grouped.agg(
            *sum_columns(*metric_cols, "failures"), F.min("example").alias("example")
        )
    failure_share = (col("failures") / col("requests")).alias("failure_share")
    return templates.select(
        template, *metric_cols, failure_share, col("example.endpoint").alias("example")
    )


def with_template(
    endpoints: DataFrame, max_sections: float = 50, max_choices: float = 3
) -> DataFrame:
    """Add ``template`` to a table of distinct ``endpoint`` values with their ``requests``.

    A slot is variable if its perplexity (the effective number of equally frequent words) exceeds
    ``max_choices``, or ``max_sections`` for the top-level segment. Unlike a distinct count, perplexity
    does not keep growing as a longer log accumulates typos.
    """
    total_requests = endpoints.agg(zeroifnull(F.sum("requests"))).first()[0]
    extensions = _collect_common_extensions(endpoints, total_requests)
    is_busy_candidate = col("is_file") & (
        col("requests") >= max(_BUSY_REQUESTS, _BUSY_SITE_SHARE * total_requests)
    )
    segments = split(regexp_replace(path(), "^/", ""), "/")
    top_level = endpoints.withColumns(
        {"segment": segments[0], "rooted": col("endpoint").startswith("/")}
    )
    sections = _generalize_segments(
        top_level, ["rooted"], max_sections, extensions, lit(False)
    ).withColumnRenamed("folded", "section")
    sections = materialize(
        sections.select(*endpoints.columns, "rooted", "section"), "sections"
    )

    exploded = sections.select(
        "*",
        posexplode(segments).alias("depth", "segment"),
        size(segments).alias("depths"),
    )
    exploded = exploded.withColumn("is_file", col("depth") == col("depths") - 1)
    template_part = (
        when(col("depth") == 0, col("section")).otherwise(col("folded")).alias("piece")
    )
    template_parts = sort_array(collect_list(struct("depth", template_part)))["piece"]
    root = when(col("rooted"), "/").otherwise("")
    return (
        _generalize_segments(
            exploded,
            ["section", "depth", "is_file"],
            max_choices,
            extensions,
            is_busy_candidate,
        )
        .groupBy(*endpoints.columns, "rooted")
        .agg(
            concat(root, array_join(template_parts, "/"), _query_template()).alias(
                "template"
            )
        )
        .drop("rooted")
    )


def _is_common(total_requests: Column) -> Column:
    return col("requests") >= greatest(
        _MIN_COMMON_SHARE * total_requests, lit(_MIN_COMMON_REQUESTS)
    )


def _collect_common_extensions(endpoints: DataFrame, total_requests: int) -> list[str]:
    counts = endpoints.groupBy(
        regexp_extract(path(), _FILE_EXTENSION_PATTERN, 0).alias("ending")
    ).agg(*sum_columns("requests"))
    common_extensions = counts.filter(_is_common(lit(total_requests)))
    # At most this many extensions can each reach the minimum share.
    return [row.ending for row in common_extensions.take(int(1 / _MIN_COMMON_SHARE))]


def _generalize_segments(
    segments: DataFrame,
    slot_keys: list[str],
    max_perplexity: float,
    extensions: list[str],
    is_busy_candidate: Column,
) -> DataFrame:
    """Add ``folded``: the original ``segment`` if it stays literal, otherwise a placeholder with its file extension."""
    word, requests = col("word"), col("requests")
    words = (
        segments.withColumn(
            "ending", regexp_extract("segment", _FILE_EXTENSION_PATTERN, 0)
        )
        .withColumn(
            "ending", when(col("ending").isin(extensions), col("ending")).otherwise("")
        )
        .withColumn(
            "word",
            prevent_filter_pushdown(
                left("segment", length("segment") - length("ending"))
            ),
        )
    )
    has_digit = word.rlike(r"\d")

    word_counts = (
        words.filter(~has_digit & (word != ""))
        .groupBy(*slot_keys, "word")
        .agg(*sum_columns("requests"))
    )
    entropy = ln(F.sum(requests)) - F.sum(requests * ln(requests)) / F.sum(requests)
    slot_stats = word_counts.groupBy(*slot_keys).agg(
        F.sum(requests).alias("total"),
        exp(entropy).alias("choices"),
        avg(when(requests >= _MIN_COMMON_REQUESTS, requests)).alias("average"),
    )
    share = requests / col("total")
    is_heavy_hitter = (share >= _LARGE_SHARE) | (share >= _FAIR_SHARE) & (
        requests >= _MANY_TIMES * col("average")
    )
    is_static = (col("choices") <= max_perplexity + 1e-9) & _is_common(col("total"))
    literal_words = (
        join_lookup(word_counts, slot_stats, *slot_keys)
        .filter(is_static | is_busy_candidate & is_heavy_hitter)
        .select(*slot_keys, "word", lit(True).alias("stays"))
    )
    placeholder = (
        when(word.rlike(r"^\d++\z"), "{number}")
        .when(has_digit, "{id}")
        .otherwise("{name}")
    )
    generalized = when((word == "") | col("stays"), col("segment")).otherwise(
        concat(placeholder, "ending")
    )
    return join_lookup(words, literal_words, *slot_keys, "word", how="left").withColumn(
        "folded", generalized
    )


def _query_template() -> Column:
    """Return the query's sorted, distinct parameter names with placeholder values, or '' if there is no query."""

    def mask_value(parameter: Column) -> Column:
        return concat(regexp_extract(parameter, r"^[A-Za-z_.-]++=", 0), lit("{value}"))

    parameters = split(get(split("endpoint", r"\?", 2), 1), "&")
    masked_parameters = sort_array(array_distinct(transform(parameters, mask_value)))
    return coalesce(concat(lit("?"), array_join(masked_parameters, "&")), lit(""))
