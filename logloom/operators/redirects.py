"""Suggest redirects for mistyped paths: the closest working path within edit distance 2, without a cross join.

Candidate pairs come from blocking. Two edits affect at most four distinct characters, so two close paths are equal
under any mask that removes all occurrences of those four. There are 31 masks, each removing about half of the
alphabet, and at least one removes any given four (Pagh, "Locality-sensitive hashing without false negatives", 2016).
Every path thus has 31 blocking keys, regardless of data size, and is compared only with paths that share one.

A missing path that is very long, is invalid UTF-8 or shares a hot key with many working paths falls back to
symmetric deletion matching. Two strings within two edits share a variant obtained by deleting up to two characters
from each. Every deletion costs one edit, except that two at the same position in the variant count as one
substitution (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Working paths are
therefore reduced to the best one per variant and substitution positions, and missing paths are joined to that
lookup. The result is exact, and large groups of similar paths do not cause a join explosion.

A path of length n has about n^2 / 2 deletion variants, but most can be pruned. The first edit between two paths is
where their common prefix ends, and the last is where their common suffix begins. So characters are only
deleted at branch points: offsets where paths diverge from a prefix or suffix shared by missing and working paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_union,
    char,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    is_valid_utf8,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from logloom.functions.columns import prevent_filter_pushdown
from logloom.functions.requests import NOT_FOUND, OK, not_found_count, path
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize

_PATHS_PER_TASK = 20_000
_BLOCK_LENGTH = 1024
_LARGEST_COMPARED_GROUP = 100
_LONGEST_COMPARED_PATH = 256
# Each mask is a rotation of this maximum-length sequence and keeps the characters whose codes map to a 1.
_SIEVE_PATTERN = "1000011100110111110100010010101"
_ASCII_SIZE = 128


def not_found_suggestions(log: DataFrame) -> DataFrame:
    """Return each path with 404s and no 200, with its ``suggestion`` and edit ``distance`` (null if unmatched).

    Ties on distance are broken by the most 200s, then by ascending path.
    """
    paths = (
        log.filter(col("status").isin(OK, NOT_FOUND) & (path() != ""))
        .groupBy(path())
        .agg(count_if(col("status") == OK).alias("successes"), not_found_count())
        .withColumns(
            {
                "works": col("successes") > 0,
                "length": F.length("path"),
                "path_hash": xxhash64("path"),
            }
        )
    )
    keyed_paths = paths.withColumn(
        "folded", prevent_filter_pushdown(_ascii_folded_path())
    ).select(*paths.columns, _blocking_keys())
    paths = materialize(keyed_paths, "paths")
    missing = paths.filter(~col("works"))
    working = paths.filter(col("works"))

    hot_keys = (
        _explode_keys(working)
        .groupBy("key")
        .count()
        .filter(col("count") > _LARGEST_COMPARED_GROUP)
    )
    hot_key_paths = _filter_by_keys(missing, hot_keys)
    long_or_invalid_paths = missing.filter(
        (col("length") > _LONGEST_COMPARED_PATH) | ~is_valid_utf8("path")
    )
    fallback_hashes = materialize(
        hot_key_paths.union(long_or_invalid_paths.select("path_hash")), "set-aside"
    )

    best_matches = _match_by_comparison(
        missing.join(fallback_hashes, "path_hash", "anti"), working
    )
    if not fallback_hashes.isEmpty():
        fallback_paths = missing.join(fallback_hashes, "path_hash", "semi")
        candidates = working.join(
            _filter_by_keys(working, _explode_keys(fallback_paths)), "path_hash", "semi"
        )
        best_matches = best_matches.unionByName(
            _match_by_deletions(fallback_paths.unionByName(candidates).drop("keys"))
        )
    return missing.join(best_matches, "path", "left").select(
        "path", "not_found", "best.choice.suggestion", "best.distance"
    )


def _ascii_folded_path() -> Column:
    """Map each non-ASCII character in the path to an ASCII one, which never increases edit distance."""
    ascii_chars = transform(
        split("path", ""), lambda character: char(F.ascii(character) % _ASCII_SIZE)
    )
    return when(col("path").rlike(r"\P{ASCII}"), array_join(ascii_chars, "")).otherwise(
        col("path")
    )


def _blocking_keys() -> Column:
    """Build one blocking key per mask by hashing the characters it keeps from the ``folded`` path."""
    keys, period = [], len(_SIEVE_PATTERN)
    for rotation in range(period):
        dropped_chars = "".join(
            chr(code)
            for code in range(_ASCII_SIZE)
            if _SIEVE_PATTERN[(code + rotation) % period] == "0"
        )
        keys.append(xxhash64(lit(rotation), translate("folded", dropped_chars, "")))
    return array(*keys).alias("keys")


def _explode_keys(paths: DataFrame) -> DataFrame:
    return paths.withColumn("key", explode("keys"))


def _filter_by_keys(paths: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct ``path_hash`` of paths that have any blocking ``key`` in ``keys_df``."""
    distinct_keys = materialize(keys_df.select("key").distinct(), "keys")
    return (
        join_lookup(_explode_keys(paths), distinct_keys, "key", how="semi")
        .select("path_hash")
        .distinct()
    )


def _match_by_comparison(missing: DataFrame, working: DataFrame) -> DataFrame:
    """Find each missing path's ``best`` match, if any. Pairs are scored in the join stage and never shuffled."""
    candidates = _explode_keys(working).select(
        "key", _suggestion_sort_key().alias("choice")
    )
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = levenshtein("path", "choice.suggestion", threshold=2)
    pairs = join_lookup(
        _explode_keys(missing), candidates.hint("merge"), "key"
    ).withColumn("distance", distance)
    return _best_matches(pairs)


def _match_by_deletions(paths: DataFrame) -> DataFrame:
    """Find each missing path's ``best`` match within ``paths``, if any, without pairwise comparison."""
    paths = materialize(paths, "paths")
    # AQE sizes tasks by their input, but each path explodes into about a hundred rows.
    num_partitions = max(
        paths.sparkSession.sparkContext.defaultParallelism,
        paths.count() // _PATHS_PER_TASK,
    )
    paths_with_offsets = materialize(
        paths.join(
            _branch_offsets(paths.repartition(num_partitions, "path_hash")), "path_hash"
        ),
        "forks",
    )
    return _match_deletion_variants(
        missing=_deletion_variants(
            paths_with_offsets.filter(~col("works")).repartition(
                num_partitions, "path_hash"
            )
        ),
        working=_deletion_variants(
            paths_with_offsets.filter(col("works")).repartition(
                num_partitions, "path_hash"
            )
        ),
    )


def _suggestion_sort_key() -> Column:
    return struct((-col("successes")).alias("rarity"), col("path").alias("suggestion"))


def _best_matches(matches: DataFrame) -> DataFrame:
    close_matches = matches.filter(col("distance").between(0, 2))
    return close_matches.groupBy("path").agg(
        F.min(struct("distance", "choice")).alias("best")
    )


def _match_deletion_variants(missing: DataFrame, working: DataFrame) -> DataFrame:
    """Join missing and working paths on their deletion variants to find each missing path's ``best`` match, if any."""
    # The planner estimates an exploded table at the size of its input and might broadcast it. Materialize
    # the hashes to get accurate size statistics, and hint a sort-merge join for the final lookup.
    variant_hash = xxhash64("remainder").alias("hash")
    missing_hashes = materialize(missing.select(variant_hash).distinct(), "remainders")
    candidates = (
        _with_replacements(
            join_lookup(
                working.select("*", variant_hash), missing_hashes, "hash", how="semi"
            )
        )
        .groupBy(
            "remainder",
            "replaced",
            (F.size("gaps") - F.size("replaced")).alias("insertions"),
        )
        .agg(F.min(_suggestion_sort_key()).alias("choice"))
    )
    matches = join_lookup(
        _with_replacements(missing), candidates.hint("merge"), "remainder", "replaced"
    )
    return _best_matches(
        matches.withColumn("distance", F.size("gaps") + col("insertions"))
    )


def _branch_offsets(paths: DataFrame) -> DataFrame:
    """Return each path's branch points for shared prefixes (``starts``) and shared suffixes (``ends``).

    Paths, prefixes and suffixes are shuffled as hashes. A collision can add a spurious branch point but not hide one.
    """
    affixes = _affix_hashes(paths)
    offset = col("offset")
    is_prefix = col("forwards")

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    branching_affixes = (
        affixes.groupBy("shared")
        .agg(
            (has_multiple_values("works") & has_multiple_values("next")).alias("forks")
        )
        .filter("forks")
    )
    return (
        join_lookup(affixes, branching_affixes, "shared", how="semi")
        .groupBy("path_hash")
        .agg(
            collect_set(when(is_prefix, offset)).alias("starts"),
            collect_set(when(~is_prefix, offset)).alias("ends"),
        )
    )


def _affix_hashes(paths: DataFrame) -> DataFrame:
    """Return the hash of every prefix and suffix of each path, with its ``offset`` and the ``next`` character.

    The text preceding a block of characters is hashed once per block, which limits the cost of very long paths.
    """
    is_prefix = col("forwards")
    length = col("length")
    block_start = col("start")
    block_offset = col("step")
    text = when(is_prefix, col("path")).otherwise(reverse("path"))
    block = struct(
        xxhash64(is_prefix, left("text", block_start)).alias("behind"),
        substr("text", block_start + 1, lit(_BLOCK_LENGTH)).alias("text"),
    )
    affix_length = block_start + block_offset
    return (
        paths.withColumn("forwards", explode(lit([True, False])))
        .withColumn("text", prevent_filter_pushdown(text))
        .withColumn("start", explode(sequence(lit(0), length, lit(_BLOCK_LENGTH))))
        .withColumn("block", prevent_filter_pushdown(block))
        .withColumn(
            "step",
            explode(
                sequence(lit(0), least(lit(_BLOCK_LENGTH - 1), length - block_start))
            ),
        )
        .withColumns(
            {
                "offset": when(is_prefix, affix_length).otherwise(
                    length - affix_length
                ),
                "shared": xxhash64("block.behind", left("block.text", block_offset)),
                "next": when(
                    affix_length < length,
                    F.ascii(substr("block.text", block_offset + 1, lit(1))),
                ).otherwise(-1),
            }
        )
    )


def _deletion_variants(paths: DataFrame) -> DataFrame:
    """Generate variants by deleting at most one character after a branching prefix and one before a branching suffix.

    ``gaps`` holds the deletion positions in ``remainder``. The second deletion may also directly follow
    the first, since two inserted characters need not end at a branch point: 'abab', 'ababab'.
    """
    first_pos = col("first")
    second_pos = col("second")
    length = col("length")
    # Positions -1 and length are sentinels for no deletion.
    has_first = first_pos >= 0
    has_second = second_pos < length
    deletion_positions = (
        when(has_first & has_second, array(first_pos, second_pos - 1))
        .when(has_first, array(first_pos))
        .when(has_second, array(second_pos))
        .otherwise(array())
    )
    variant = concat(
        _cut(lit(0), first_pos),
        _cut(first_pos + 1, second_pos),
        _cut(second_pos + 1, length),
    )
    return (
        paths.withColumn("first", explode(array_append("starts", -1)))
        .withColumn(
            "end", explode(array_union("ends", array(first_pos + 2, length + 1)))
        )
        .withColumn("second", col("end") - 1)
        .filter((first_pos < second_pos) & (second_pos <= length))
        .select(
            "path",
            "successes",
            variant.alias("remainder"),
            deletion_positions.alias("gaps"),
        )
    )


def _with_replacements(variants: DataFrame) -> DataFrame:
    """Explode each variant into one row per subset of ``gaps``, as possible substitution positions (``replaced``)."""
    subsets = array(
        *[
            F.slice("gaps", start, size)
            for start, size in ((1, 0), (1, 1), (2, 1), (1, 2))
        ]
    )
    return variants.withColumn("replaced", explode(array_distinct(subsets)))


def _cut(start: Column, end: Column) -> Column:
    return col("path").substr(start + 1, end - start)
