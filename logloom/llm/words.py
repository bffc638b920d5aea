"""Split Arrow text batches into words without creating a Python object per word. Null texts are treated as empty."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logloom.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """The flattened words of a batch of texts, in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning word ids and the vocabulary they index into."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_membership_mask(raw: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``raw`` that occur in ``members``."""
    return np.frombuffer(
        raw.translate(bytes(byte in members for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array,
    separators: bytes = WHITE_SPACE,
    marks: bytes = b"",
    lower: bool = True,
) -> Words:
    """Split on ASCII ``separators``. Each byte in ``marks`` becomes its own word. ``lower`` affects only A-Z."""
    raw, text_offsets = utf8_bytes(texts)
    is_separator = byte_membership_mask(raw, separators)
    is_break = byte_membership_mask(raw, separators + marks) if marks else is_separator
    is_boundary = np.empty(len(raw) + 1, bool)
    is_boundary[1:-1] = is_break[:-1] | is_break[1:]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
    ends = np.flatnonzero(is_boundary[1:] & ~is_separator)
    word_bytes = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends + 1 - starts)),
        pa.py_buffer(word_bytes),
    ]
    return Words(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        np.searchsorted(starts, text_offsets),
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts totalling at most ``max_bytes``. An oversized text gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one chunk at a time to bound memory usage."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(chunk) for chunk in iter_text_chunks(texts, max_bytes)]
            )

    return arrow_udf(apply, return_type)
