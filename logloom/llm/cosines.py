"""Comparing the queries and vectors that meet in one task: roughly, by codes of a byte per number, or exactly.

Rows have an ``id`` and a ``vector``. A code is a vector too, with a ``slack``: how far its direction is from the true
one. The cosine of two codes is therefore off by no more than the sum of their slacks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE = "id long, vector array<byte>, slack float"
MATCH = "query_id long, vec_id long, score double"
CONTENDER = "query_id long, vec_id long, low float, high float, crowd long"
NUMBERS_IN_MEMORY = 1 << 20

# Some queries, by their rows, and the range of vectors that they are compared with.
ComparisonBlock = tuple[np.ndarray, int, int]

# More than a matrix product can differ from the exact score, and more than single precision can move a bound.
_ROUNDING, _SINGLE_ROUNDING = 1e-12, 1e-6
_NO_LEADER = np.finfo(float).min


def to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """The vectors in double precision, each scaled by a power of two, which is exact, so that no square overflows."""
    matrix = np.zeros((len(vectors), dimension))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_vectors(rows: pa.Table, dimension: int) -> np.ndarray:
    return _l2_normalize(to_scaled_matrix(rows["vector"], dimension))


def quantize_vectors(ids: pa.Array, directions: np.ndarray) -> pa.RecordBatch:
    """``id``, the code as ``vector``, and ``slack``."""
    codes = np.rint(127 * directions / np.abs(directions).max(axis=1, keepdims=True))
    slack = np.linalg.norm(_l2_normalize(codes) - directions, axis=1) + _SINGLE_ROUNDING
    lists = pa.ListArray.from_arrays(
        np.arange(len(codes) + 1) * codes.shape[1], codes.astype(np.int8).ravel()
    )
    return pa.record_batch(
        {"id": ids, "vector": lists, "slack": slack.astype(np.float32)}
    )


def rowwise_cosine_similarity(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Row by row. Unlike a matrix product, which rounds by position, this gives equal pairs equal scores."""
    return (ones * others).sum(axis=1) / (
        np.linalg.norm(ones, axis=1) * np.linalg.norm(others, axis=1)
    )


def contenders(
    queries: pa.Table,
    codes: pa.Table,
    meetings: Iterable[ComparisonBlock],
    k: int,
    dimension: int,
    crowd_size: int,
) -> pa.RecordBatch:
    """The pairs that may be among a query's best ``k``, with a ``low`` and a ``high`` bound on their true score.

    Where a bucket has more than ``crowd_size`` for one query, the codes cannot tell its vectors apart. The pair with
    the highest bound then stands for all of them, and names the bucket as its ``crowd``.
    """
    query_slack = queries["slack"].to_numpy()
    slack = codes["slack"].to_numpy()
    leaders = np.full((len(queries), k), _NO_LEADER)
    found = [np.empty((5, 0))]
    for (block, start, end), scores in _score_blocks(
        queries, codes, meetings, dimension
    ):
        margin = query_slack[block, None] + slack[start:end]
        low, high = scores - margin, scores + margin
        may_win = high >= _update_top_k_threshold(leaders, block, low)
        is_crowd = may_win.sum(axis=1) > crowd_size
        may_win[is_crowd] = np.arange(end - start) == high[is_crowd].argmax(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero(may_win)
        found.append(
            [block[rows], start + columns, low[may_win], high[may_win], is_crowd[rows]]
        )

    query, row, low, high, is_crowd = np.hstack(found)
    query = query.astype(np.int64)
    row = row.astype(np.int64)
    pairs = {
        "query_id": queries["id"].to_numpy()[query],
        "vec_id": codes["id"].to_numpy()[row],
        "low": low.astype(np.float32),
        "high": high.astype(np.float32),
        "crowd": pa.array(
            pc.list_flatten(codes["buckets"]).to_numpy()[row], mask=is_crowd == 0
        ),
    }
    return pa.record_batch(pairs).filter(high >= leaders[query, 0])


def best_matches(
    queries: pa.Table,
    vectors: pa.Table,
    meetings: Iterable[ComparisonBlock],
    k: int,
    dimension: int,
) -> pa.RecordBatch:
    """Each query's best ``k`` among the vectors that it meets, by their exact scores."""
    ids = vectors["id"].to_numpy()
    asked, stored = (
        to_scaled_matrix(side["vector"], dimension) for side in (queries, vectors)
    )

    def best_of(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        query, row = pairs = np.hstack(pairs)
        parts = np.array_split(
            pairs, 1 + len(row) * dimension // NUMBERS_IN_MEMORY, axis=1
        )
        scores = np.concatenate(
            [
                rowwise_cosine_similarity(asked[ones], stored[others])
                for ones, others in parts
            ]
        )
        order = np.lexsort((ids[row], -scores, query))
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return pairs[:, order], scores[order]

    leaders = np.full((len(queries), k), _NO_LEADER)
    held = [np.empty((2, 0), np.int64)]
    n_new = 0
    for (block, start, _), scores in _score_blocks(
        queries, vectors, meetings, dimension
    ):
        rows, columns = np.nonzero(
            scores >= _update_top_k_threshold(leaders, block, scores) - _ROUNDING
        )
        held.append(np.stack([block[rows], start + columns]))
        n_new += len(rows)
        # Among vectors that differ only in their last bits, every pair is held.
        if n_new > NUMBERS_IN_MEMORY:
            held, n_new = [best_of(held)[0]], 0
    (query, row), scores = best_of(held)
    return pa.record_batch(
        {
            "query_id": queries["id"].to_numpy()[query],
            "vec_id": ids[row],
            "score": scores,
        }
    )


def _score_blocks(
    queries: pa.Table,
    vectors: pa.Table,
    meetings: Iterable[ComparisonBlock],
    dimension: int,
) -> Iterator[tuple[ComparisonBlock, np.ndarray]]:
    """The meetings in parts of bounded size, each with its cosines. That of a query with its own id is -inf."""
    query_ids = queries["id"].to_numpy()
    ids = vectors["id"].to_numpy()
    asked = to_unit_vectors(queries, dimension)
    stored = to_unit_vectors(vectors, dimension)
    for askers, start, end in meetings:
        if start < end:
            for block in np.array_split(
                askers, 1 + len(askers) * (end - start) // NUMBERS_IN_MEMORY
            ):
                scores = asked[block] @ stored[start:end].T
                scores[query_ids[block, None] == ids[start:end]] = -np.inf
                yield (block, start, end), scores


def _update_top_k_threshold(
    leaders: np.ndarray, block: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Add the scores to each query's ``leaders``, and return the least of those as a column."""
    k = leaders.shape[1]
    leaders[block] = best = np.partition(np.hstack([leaders[block], scores]), -k)[
        :, -k:
    ]
    return best[:, :1]


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
