"""Toxicity scoring based on clauses matched by a weighted finite-state grammar."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, log1p, make_valid_utf8

from logloom.llm.grammar import ComposedTransducer, Symbol
from logloom.llm.lexicon import Lexicon, learn_lexicon, split_tokens
from logloom.llm.words import make_text_udf

_RESULT_SCHEMA = "struct<score double, evidence double, n_clauses long, worst_clause string, n_tokens long>"
_PRIOR_WEIGHTS = (-4.0, 3.5, 2.0, 0.2)
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a grammar, and a logistic regression that maps a text's clause weights to a probability.

    The defaults provide a usable English model without labelled data.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    grammar: ComposedTransducer = field(default_factory=ComposedTransducer)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def findings(self, texts: pa.Array) -> pa.Array:
        token_ids, vocabulary, offsets = split_tokens(texts)
        symbols = self.lexicon.symbols(vocabulary)[token_ids]
        # The transducer resets on each line, and lines without a slur or harm verb cannot match.
        line_offsets = np.union1d(offsets, np.flatnonzero(symbols == Symbol.LINE))
        triggers = np.flatnonzero((symbols == Symbol.SLUR) | (symbols == Symbol.HARM))
        matches: list[list[tuple[float, int, int]]] = [[] for _ in range(len(texts))]
        for line in np.unique(np.searchsorted(line_offsets, triggers, "right") - 1):
            line_start = line_offsets[line]
            clauses = self.grammar.clauses(
                symbols[line_start : line_offsets[line + 1]].tolist()
            )
            text_matches = matches[np.searchsorted(offsets, line_start, "right") - 1]
            text_matches += [
                (weight, line_start + start, line_start + end)
                for weight, start, end in clauses
            ]

        def decode(clause: tuple[float, int, int]) -> str:
            return " ".join(
                vocabulary.take(token_ids[clause[1] : clause[2]]).to_pylist()
            )

        evidence = np.array(
            [sum(clause[0] for clause in clauses) for clauses in matches], float
        )
        columns = {
            "score": _sigmoid(
                _build_features(evidence, np.diff(offsets)) @ self.weights
            ),
            "evidence": evidence,
            "n_clauses": [len(clauses) for clauses in matches],
            "worst_clause": pa.array(
                [decode(max(clauses)) if clauses else None for clauses in matches],
                pa.string(),
            ),
            "n_tokens": np.diff(offsets),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_toxicity_model(examples: DataFrame) -> ToxicityModel:
    """Extend the insult lexicon, then fit the logistic regression, from ``text`` and ``label`` (1 toxic, 0 clean).

    Weights are regularised towards the defaults, so with few or no examples the result is close to the default model.
    """
    model = ToxicityModel(learn_lexicon(examples))
    scored = examples.select(
        "label", _toxicity_result_column(model).alias("found")
    ).select("label", "found.*")
    # Aggregate into log-scale bins so the collected result stays small regardless of the number of texts.
    bins = [F.round(log1p("evidence"), 1), F.round(log1p("n_tokens") / 2, 1)]
    stats = scored.groupBy(*bins).agg(
        avg("evidence"), avg("n_tokens"), count("*"), count_if(scored.label == 1)
    )
    evidence, n_tokens, n_texts, n_toxic = (
        np.array(stats.collect(), float).reshape(-1, 6).T[2:]
    )
    return replace(
        model,
        weights=_fit_logistic_regression(
            _build_features(evidence, n_tokens), n_texts, n_toxic
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, ``evidence`` (total clause weight), ``n_clauses`` and ``worst_clause``.

    Each row is scored independently on its full ``text``, so duplicate rows and null ids are preserved. Null and
    empty texts are scored as having no matching clauses. ``worst_clause`` is the highest-weighted clause, with ties
    going to the last one.
    """
    result = _toxicity_result_column(model)
    return docs.withColumns(
        {
            name: result[name]
            for name in ("score", "evidence", "n_clauses", "worst_clause")
        }
    )


def _toxicity_result_column(model: ToxicityModel) -> Column:
    return make_text_udf(model.findings, _RESULT_SCHEMA)(make_valid_utf8("text"))


def _build_features(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, presence (evidence capped at 1), log evidence and log evidence density."""
    presence = np.minimum(evidence, 1)
    density = presence * np.log((evidence + 1) / (n_tokens + 1))
    return np.column_stack(
        [np.ones(len(evidence)), presence, np.log1p(evidence), density]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit the weights using damped Newton's method with a Gaussian prior centred on the default weights."""
    weights = np.array(_PRIOR_WEIGHTS)
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (n_toxic - n_texts * probs) - _PRIOR_STRENGTH * (
            weights - _PRIOR_WEIGHTS
        )
        neg_hessian = features.T * (
            n_texts * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1, 2 * np.abs(step).max())
    return tuple(weights.tolist())
