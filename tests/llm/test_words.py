import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.arrays import batch_bisect_left, lengths_to_offsets
from logloom.llm.suffix_array import SuffixArray
from logloom.llm.words import iter_text_chunks, split_words
from tests.llm.support import ascii_lower

TEXTS = st.lists(
    st.none() | st.text("aB É.\n\t😀", max_size=12), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], marks=b".")
    actual = pa.LargeListArray.from_arrays(
        words.bounds, words.values.cast(pa.string())
    ).to_pylist()
    assert actual == [re.findall(r"[^ \n\t.]+|\.", ascii_lower(text)) for text in texts]


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None)
def test_chunking_keeps_texts_intact(texts, max_bytes):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(filter(None, chunk)).encode()) <= max_bytes
        for chunk in chunks
    )


@given(st.lists(st.integers(0, 9), min_size=1), st.integers(-1, 10), st.data())
@settings(deadline=None)
def test_bisect_searches_within_each_range(values, target, data):
    values = np.sort(values)
    bounds = st.tuples(st.integers(0, len(values)), st.integers(0, len(values))).map(
        sorted
    )
    low, high = np.array(data.draw(st.lists(bounds, min_size=1))).T
    actual = batch_bisect_left(values.__getitem__, np.full(len(low), target), low, high)
    assert actual.tolist() == [
        a + np.searchsorted(values[a:b], target) for a, b in zip(low, high, strict=True)
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4))
@settings(deadline=None)
def test_suffix_array_is_sorted_lexicographically(texts):
    suffix_array = SuffixArray(
        np.array(sum(texts, []), np.int64),
        lengths_to_offsets(np.array([len(text) for text in texts])),
    )
    symbols = suffix_array.symbols.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
