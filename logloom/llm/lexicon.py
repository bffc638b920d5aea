"""Define the seed lexicon for the abusive-clause grammar and learn additional insults from labelled texts."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    explode,
    least,
    left,
    lit,
    ln,
    make_valid_utf8,
    transform,
    try_divide,
    zeroifnull,
)

from logloom.llm.arrays import offsets_to_segment_ids, find_run_offsets
from logloom.llm.grammar import Symbol
from logloom.llm.words import iter_text_chunks, split_words
from logloom.sources.scratch import materialize

# Common English words and punctuation, grouped by grammar symbol.
_WORDS_BY_SYMBOL = {
    Symbol.SLUR: """
        asshole assholes bastard bastards bitch bitches clown cretin cretins degenerate dimwit disgusting dumb
        dumbass filth idiot idiotic idiots imbecile imbeciles jackass loser losers lowlife moron moronic morons
        pathetic scum scumbag scumbags stupid trash twat vermin wanker worthless""",
    Symbol.BOOST: "absolute bloody complete damn filthy fucking so such total utter utterly",
    Symbol.HARM: "beat burn choke destroy drown fuck hang hurt kill murder punch shoot slap stab strangle torture",
    Symbol.INTENT: "go going gonna i'd i'll let's must ought should wanna want we'll will",
    Symbol.TARGET: """
        he he's her him she she's them they they're y'all you you're your yourself yourselves""",
    Symbol.NOT: """
        ain't aren't can't didn't doesn't don't hardly isn't neither never nobody nor not shouldn't wasn't
        weren't won't wouldn't""",
    Symbol.SAYS: "according alleged called calls claimed claims quoted reported said says shouted told wrote yelled",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", : ( )",
    Symbol.STOP: ". ! ? ; but however yet",
}
SEED_WORDS = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
} | {"\n": Symbol.LINE}

_PUNCTUATION = b'",:().!?;\n'
_SEPARATORS = bytes(
    byte
    for byte in range(128)
    if not chr(byte).isalnum() and byte not in b"'" + _PUNCTUATION
)
# ASCII replacements for Unicode punctuation and symbols.
_PUNCTUATION_REPLACEMENTS = {
    "[‘’]": "'",
    "[“”„«»]": '"',
    "[…。！？]": ".",
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{1F000}-\x{1FAFF}]": " ",
}
_STEM_LENGTHS = range(4, 9)


class Lexicon:
    """Map tokens to grammar symbols by exact match on ``words``. Other tokens prefixed by any of ``stems`` are slurs."""

    def __init__(
        self, words: Mapping[str, Symbol] = SEED_WORDS, stems: Sequence[str] = ()
    ):
        self.words = pa.array(list(words), pa.string())
        self.meanings = np.array([*words.values(), Symbol.WORD], np.int8)
        self.stems = {
            n: pa.array([stem for stem in stems if len(stem) == n])
            for n in set(map(len, stems))
        }

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        symbols = self.meanings[
            pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        ]
        for length, stems in self.stems.items():
            has_stem = pc.is_in(
                pc.utf8_slice_codeunits(tokens, 0, length), stems
            ).to_numpy(False)
            symbols[has_stem & (symbols == Symbol.WORD)] = Symbol.SLUR
        return symbols


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokenize texts into words and punctuation, returning token ids, the lowercase vocabulary and text offsets."""
    if pc.any(
        pc.match_substring_regex(texts, "|".join(_PUNCTUATION_REPLACEMENTS))
    ).as_py():
        for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = split_words(texts, _SEPARATORS, _PUNCTUATION)
    raw_ids, raw_vocabulary = words.numbered()
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_vocabulary.cast(pa.string())), "'"
    ).dictionary_encode()
    return normalized.indices.to_numpy()[raw_ids], normalized.dictionary, words.bounds


def learn_lexicon(
    examples: DataFrame, min_precision: float = 0.8, max_terms: int = 50_000
) -> Lexicon:
    """Extend the seed lexicon with words and stems that predict toxicity, and drop seed slurs the labels contradict.

    ``examples`` must have ``text`` and ``label`` columns. A term's support is the number of toxic texts containing
    it, capped at its number of distinct contexts in them, so rare words in a heavily duplicated text aren't learned
    as insults. A term must also be statistically significant after correcting for vocabulary size. ``max_terms``
    limits the number of learned terms.
    """
    agg_exprs = [
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        bit_or("settings").alias("settings"),
    ]
    texts_df = examples.select(make_valid_utf8("text").alias("text"), "label")
    words_df = texts_df.mapInArrow(
        _count_words_by_label, "term string, toxic long, clean long, settings long"
    )
    words_df = materialize(words_df.groupBy("term").agg(*agg_exprs), "words")
    n_words, n_toxic, n_clean = words_df.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon()

    term = col("term")
    toxic_count = col("toxic")
    clean_count = col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    stem_lengths = F.filter(lit(list(_STEM_LENGTHS)), lambda n: n < F.length(term))
    stems_df = words_df.withColumn(
        "term", explode(transform(stem_lengths, lambda n: left(term, n)))
    )
    # Require each stem to be supported by several words, or 'pathetic' alone would make 'path' an insult.
    stems_df = (
        stems_df.groupBy(term)
        .agg(*agg_exprs, F.max(toxic_count).alias("most"))
        .filter(2 * col("most") < toxic_count)
        .drop("most")
    )
    support = least(toxic_count, bit_count("settings"))
    precision = try_divide(
        support, support + clean_count * try_divide(support, toxic_count)
    )
    log_likelihood_ratio = support * (
        ln(precision / base_rate)
        + zeroifnull((1 / precision - 1) * ln((1 - precision) / (1 - base_rate)))
    )
    learned_terms = (
        words_df.withColumn("is_stem", lit(False))
        .union(stems_df.withColumn("is_stem", lit(True)))
        .filter(
            (precision >= max(min_precision, base_rate))
            & (log_likelihood_ratio >= math.log(n_words))
        )
        .orderBy(log_likelihood_ratio.desc(), term, "is_stem")
        .limit(max_terms)
        .collect()
    )
    seed_slurs = [word for word, symbol in SEED_WORDS.items() if symbol == Symbol.SLUR]
    rejected_seeds = words_df.filter(
        term.isin(seed_slurs)
        & (clean_count >= 20)
        & (toxic_count * (1 - base_rate) <= 2 * clean_count * base_rate)
    ).collect()
    seeds = {
        word: SEED_WORDS[word]
        for word in SEED_WORDS.keys() - {row.term for row in rejected_seeds}
    }
    new_words = {row.term: Symbol.SLUR for row in learned_terms if not row.is_stem}
    return Lexicon(
        new_words | seeds, [row.term for row in learned_terms if row.is_stem]
    )


def _count_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts containing each word.

    ``settings`` is a 64-bit bitmap of the word's contexts in toxic texts: each (previous, next) token pair hashes
    to one bit.
    """
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False) == 1
        for texts in iter_text_chunks(batch["text"]):
            token_ids, vocabulary, offsets = split_tokens(texts)
            is_toxic = labels[: len(texts)]
            labels = labels[len(texts) :]
            text_ids = offsets_to_segment_ids(offsets)
            pair_keys = np.sort(text_ids << 32 | token_ids)
            pair_text_ids, pair_token_ids = np.divmod(
                pair_keys[find_run_offsets(pair_keys)[:-1]], 1 << 32
            )
            toxic_counts = np.bincount(
                pair_token_ids[is_toxic[pair_text_ids]], minlength=len(vocabulary)
            )

            vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(False)
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, vocabulary_bytes), np.int64
            )[token_ids]
            is_same_text = text_ids[1:] == text_ids[:-1]
            context_hashes = np.zeros(len(token_ids), np.int64)
            context_hashes[1:] += hashes[:-1] * is_same_text
            context_hashes[:-1] += (hashes[1:] >> 6) * is_same_text
            context_bitmaps = np.zeros(len(vocabulary), np.int64)
            np.bitwise_or.at(
                context_bitmaps,
                token_ids[is_toxic[text_ids]],
                1 << context_hashes[is_toxic[text_ids]] % 64,
            )
            clean_counts = (
                np.bincount(pair_token_ids, minlength=len(vocabulary)) - toxic_counts
            )
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                    "settings": context_bitmaps,
                }
            )
