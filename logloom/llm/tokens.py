"""Tokenize documents into pieces of token ids using a ``tokenizers`` vocabulary file."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from logloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from logloom.llm.words import iter_text_chunks, split_words, utf8_bytes

_PARTS_PER_CALL = 512
_PARTS_REMEMBERED = 1_000_000
# Latin and Cyrillic letters that remain one character after normalisation and lower-casing, unlike dotted I (U+0130).
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each ``text`` is encoded in full and followed by ``end_id``, so a null or empty text yields one token. Only
    documents longer than ``max_length`` are split, into full pieces plus a remainder. Every row is treated as a
    document regardless of its id, and other columns are ignored. The file is read on the driver and broadcast.

    Set ``by_word`` if the tokenizer discards whitespace and never uses context across it. Each worker then caches
    word encodings, which gives the same ids several times faster. If the tokenizer is also case-insensitive and has
    an end-of-word suffix, "Word," and "word" share a cache entry.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for a token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(definition=definition, by_word=by_word)
    )
    tokenize_batches = partial(
        _pieces, shared=shared, max_length=max_length, end_id=end_id
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", make_valid_utf8("text").alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encode = _get_cached_encoder(shared.value)
        row_offset = 0
        for texts in iter_text_chunks(batch["text"]):
            ids, offsets = encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            first_pieces = lengths_to_offsets(-(-np.diff(offsets) // max_length))
            text_indices = offsets_to_segment_ids(first_pieces)
            piece_indices = np.arange(len(text_indices)) - first_pieces[text_indices]
            piece_offsets = np.append(
                offsets[text_indices] + piece_indices * max_length, len(ids)
            )
            buffers = [
                None,
                pa.py_buffer(piece_offsets * ids.itemsize),
                pa.py_buffer(ids),
            ]
            columns = {
                "doc_id": batch["doc_id"].take(row_offset + text_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": np.diff(piece_offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(piece_indices), buffers
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)
            row_offset += len(texts)
            # Arrow's memory pool would otherwise retain the buffers freed as the word cache grows.
            pa.default_memory_pool().release_unused()


def _get_cached_encoder(
    shared: SimpleNamespace,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Lazily build the encoder and store it on the worker's broadcast value, so later tasks reuse its word cache."""
    if not hasattr(shared, "encoder"):
        # Each task has one core, so tokenizer threads would only waste memory on per-thread caches.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        shared.encoder = (
            _WordEncoder(tokenizer)
            if shared.by_word
            else partial(_encode_texts, tokenizer)
        )
    return shared.encoder


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets."""
    encoded = [_encode(tokenizer, text.as_py() or "") for text in texts]
    return np.concatenate(encoded), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64)
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """Encode one text at a time, since the tokenizer's output uses about 30 times the memory of the ids alone."""
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )


class _WordEncoder:
    """Like ``_encode_texts``, but splits each word into two parts and keeps their token ids in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.ends_word = _build_word_end_mask(tokenizer)
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) > _PARTS_REMEMBERED:
            self._forget()
        words = split_words(texts, b" \t\n\r", lower=False)
        word_ids, vocabulary = words.numbered()
        parts = self._cut(vocabulary.view(pa.large_string())).dictionary_encode()
        slots = self._slots(parts.dictionary)[parts.indices.to_numpy()]
        part_tokens = self.ids.take(slots)
        word_tokens = pa.LargeListArray.from_arrays(
            part_tokens.offsets[::2], part_tokens.values
        ).take(word_ids)
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[words.bounds],
        )

    def _forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _is_plain(self, words: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words, pattern).to_numpy(False) & (
            self.ends_word is not None
        )

    def _cut(self, words: pa.Array) -> pa.Array:
        """Split plain words into (ASCII-lower-cased letters, trailing punctuation) and other words into (word, '')."""
        is_plain = self._is_plain(words, f"^{_LETTER}+[[:punct:]]*$")
        raw, offsets = utf8_bytes(pc.if_else(is_plain, pc.ascii_lower(words), words))
        letters_end = (
            offsets[:-1]
            + pc.binary_length(pc.ascii_rtrim(words, string.punctuation)).to_numpy()
        )
        splits = np.repeat(offsets, 2)[1:]
        splits[1::2] = np.where(is_plain, letters_end, offsets[1:])
        return pa.Array.from_buffers(
            pa.large_string(),
            2 * len(words),
            [None, pa.py_buffer(splits), pa.py_buffer(raw)],
        )

    def _slots(self, distinct_parts: pa.Array) -> np.ndarray:
        """Return the cache slot of each part, encoding and caching any misses first."""
        match_indices = pc.index_in(self.parts, distinct_parts).fill_null(-1).to_numpy()
        slots = np.full(len(distinct_parts), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
        misses = np.flatnonzero(slots < 0)
        is_plain = self._is_plain(distinct_parts.take(misses), f"^{_LETTER}+$")
        parts, ids = [self.parts], [self.ids]
        for group, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            slots[group] = sum(map(len, parts)) + np.arange(len(group))
            parts.append(distinct_parts.take(group))
            for start in range(0, len(group), _PARTS_PER_CALL):
                ids.append(
                    encode(
                        parts[-1].slice(start, _PARTS_PER_CALL).to_numpy(False).tolist()
                    )
                )
        self.parts, self.ids = pa.concat_arrays(parts), pa.concat_arrays(ids)
        return slots

    def _encode_plain(self, parts: list[str]) -> pa.LargeListArray:
        """Encode letter-only parts as a single text, relying on each having exactly one end-of-word token."""
        ids = _encode(self.tokenizer, " ".join(parts))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(parts):
            return self._encode_any(parts)
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)

    def _encode_any(self, parts: list[str]) -> pa.LargeListArray:
        encoding = self.tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(parts) + 1))
        return pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, "<u4"))


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a boolean mask of end-of-word tokens, indexed by token id.

    Return None unless the tokenizer has an end-of-word suffix, is case-insensitive and splits off punctuation.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    upper_joined = " ".join(
        f"{string.ascii_uppercase}{mark}" for mark in string.punctuation
    )
    lower_spaced = " ".join(
        f"{string.ascii_lowercase} {mark}" for mark in string.punctuation
    )
    if not suffix or not np.array_equal(
        _encode(tokenizer, upper_joined), _encode(tokenizer, lower_spaced)
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return ends_word
