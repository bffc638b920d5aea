"""Check redirect suggestions against a brute-force comparison of all path pairs."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import unhex

from logloom.operators import not_found_suggestions, redirects
from tests.support import (
    assert_same_rows,
    make_log_df,
    make_request,
    rows,
    measure_shuffle_bytes,
)


def edit_distance(a, b):
    previous = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def brute_force_suggestions(valid_paths, missing_paths):
    success_counts = Counter(valid_paths)
    for path, not_found_count in Counter(missing_paths).items():
        if path not in success_counts:
            candidates = [
                other for other in success_counts if abs(len(other) - len(path)) <= 2
            ]
            distance, _, best = min(
                [(edit_distance(path, p), -success_counts[p], p) for p in candidates],
                default=(3, 0, ""),
            )
            yield (
                (path, not_found_count, best, distance)
                if distance <= 2
                else (path, not_found_count, None, None)
            )


def get_suggestions(spark, valid_paths, missing_paths):
    requests = [make_request(endpoint=path) for path in valid_paths] + [
        make_request(endpoint=path, status=404) for path in missing_paths
    ]
    return not_found_suggestions(make_log_df(spark, requests))


def add_typos(rng, path, alphabet):
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(path))
        path = (
            path[:position]
            + rng.choice(["", *alphabet])
            + path[position + rng.randint(0, 1) :]
        )
    return path or alphabet[0]


@pytest.mark.parametrize(("alphabet", "longest"), [("ab", 14), ("a/é🙂\x00", 7)])
def test_matches_brute_force_on_many_similar_paths(spark, alphabet, longest):
    rng = random.Random(longest)
    valid_paths = [
        "".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(250)
    ]
    missing_paths = [
        add_typos(rng, rng.choice(valid_paths), alphabet) for _ in range(600)
    ]
    assert_same_rows(
        get_suggestions(spark, valid_paths, missing_paths).collect(),
        brute_force_suggestions(valid_paths, missing_paths),
    )


def test_matches_brute_force_on_isolated_path_pairs(spark):
    rng = random.Random(4)
    valid_paths, missing_paths, expected = [], [], []
    for pair in range(4000):
        # Each pair uses a unique two-letter alphabet, so no two pairs share a prefix or suffix.
        alphabet = chr(0x4E00 + 2 * pair) + chr(0x4E01 + 2 * pair)
        valid_paths.append("".join(rng.choices(alphabet, k=rng.randint(3, 10))))
        missing_paths.append(add_typos(rng, valid_paths[-1], alphabet))
        expected += brute_force_suggestions(valid_paths[-1:], missing_paths[-1:])
    assert_same_rows(
        get_suggestions(spark, valid_paths, missing_paths).collect(), expected
    )


def test_handles_edits_at_hash_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(redirects, "_BLOCK_LENGTH", 3)
    rng = random.Random(9)
    valid_paths = [
        "".join(rng.choices("abé", k=rng.randint(1, 13))) for _ in range(150)
    ]
    missing_paths = [add_typos(rng, path, "abé") for path in valid_paths * 2]
    assert_same_rows(
        get_suggestions(spark, valid_paths, missing_paths).collect(),
        brute_force_suggestions(valid_paths, missing_paths),
    )


def test_long_paths_are_compared_without_truncation(spark):
    path = "/" + "".join(random.Random(6).choices("abcdef", k=150_000))
    near, far = f"/X{path[1:-1]}Y", f"{path[:-3]}XYZ"
    assert rows(get_suggestions(spark, [path], [near, far])) == [
        (near, 1, path, 2),
        (far, 1, None, None),
    ]


def test_any_four_characters_are_dropped_by_at_least_one_filter():
    pattern = redirects._SIEVE_PATTERN
    keep_masks = [
        int(pattern[code:] + pattern[:code], 2) for code in range(len(pattern))
    ]
    assert all(
        (a | b | c | d).bit_count() < len(pattern)
        for a, b, c, d in combinations(keep_masks, 4)
    )


@pytest.mark.parametrize(
    "largest_group", [0, 8, 1000], ids=["deletions", "both", "comparison"]
)
def test_pairwise_and_deletion_strategies_give_same_suggestions(
    spark, monkeypatch, largest_group
):
    monkeypatch.setattr(redirects, "_LARGEST_COMPARED_GROUP", largest_group)
    rng = random.Random(5)
    alphabet = "ai7/\\é🙂\x00\x80\n"
    valid_paths = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 24))) for _ in range(120)
    ]
    valid_paths += [
        add_typos(rng, path, alphabet) for path in valid_paths[:40]
    ] + valid_paths[:20]
    missing_paths = [add_typos(rng, path, alphabet) for path in valid_paths * 2]
    assert_same_rows(
        get_suggestions(spark, valid_paths, missing_paths).collect(),
        brute_force_suggestions(valid_paths, missing_paths),
    )


def test_shuffle_size_is_bounded_for_typos_in_shared_prefixes_and_suffixes(spark):
    # The paths and their typos are synthetic.
    rng = random.Random(7)
    valid_paths = [
        f"/library/archive/{''.join(rng.choices(ascii_lowercase, k=20))}/overview.html"
        for _ in range(1000)
    ]
    missing_paths = [add_typos(rng, path, ascii_lowercase) for path in valid_paths]
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: get_suggestions(spark, valid_paths, missing_paths).collect()
    )
    assert shuffle_bytes < 50 * sum(map(len, valid_paths + missing_paths))


def test_invalid_utf8_byte_counts_as_one_edit(spark):
    # These synthetic paths deliberately include invalid UTF-8 bytes.
    statuses = {
        b"/cafe": 200,
        b"/caf\xe9": 404,
        b"/price\xa3list": 200,
        b"/price-list": 404,
    }
    log = make_log_df(
        spark,
        [
            make_request(endpoint=path.hex(), status=status)
            for path, status in statuses.items()
        ],
    )
    result = not_found_suggestions(
        log.withColumn("endpoint", unhex("endpoint").cast("string"))
    )
    assert rows(result.selectExpr("binary(suggestion)", "distance")) == [
        (b"/cafe", 1),
        (b"/price\xa3list", 1),
    ]
