"""A grammar for scoring abusive clauses, composed from five small weighted finite-state transducers.

Each transducer reads a symbol, emits a symbol to the next transducer and adds a weight. A clause's weight is the
sum along its path, so a word scores higher when it targets someone and near zero when negated or in reported speech.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

Symbol = IntEnum(
    "Symbol",
    "WORD SLUR BOOST HARM INTENT TARGET NOT SAYS QUOTE PAUSE STOP LINE INSULT ABUSE THREAT MUTED",
    start=0,
)

ATTACK_WEIGHTS = {Symbol.INSULT: 1.0, Symbol.ABUSE: 1.5, Symbol.THREAT: 2.0}
MUTED_WEIGHT = 0.1
TARGET_WEIGHT = 1.0
CLAUSE_ENDS = frozenset({Symbol.PAUSE, Symbol.STOP, Symbol.LINE})
_INTENT_WINDOW = 4
_NEGATION_WINDOW = 4


class Arc(NamedTuple):
    state: Hashable
    symbol: Symbol
    weight: float = 0.0


class Transducer(NamedTuple):
    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def _insult_transition(is_boosted: bool, symbol: Symbol) -> Arc:
    """Match ``BOOST? SLUR``: a slur with an optional intensifier."""
    if symbol != Symbol.SLUR:
        return Arc(symbol == Symbol.BOOST, symbol)
    attack = Symbol.ABUSE if is_boosted else Symbol.INSULT
    return Arc(False, attack, ATTACK_WEIGHTS[attack])


def _threat_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Match ``HARM TARGET``, either as an imperative at the start of a clause or shortly after an intent word."""
    remaining_window, expects_target = state
    if expects_target and symbol == Symbol.TARGET:
        return Arc((0, False), Symbol.THREAT, ATTACK_WEIGHTS[Symbol.THREAT])
    if symbol in CLAUSE_ENDS:
        return Arc((1, False), symbol)
    if symbol == Symbol.INTENT:
        return Arc((_INTENT_WINDOW, False), symbol)
    return Arc(
        (max(remaining_window - 1, 0), remaining_window > 0 and symbol == Symbol.HARM),
        symbol,
    )


def _negation_transition(remaining_window: int, symbol: Symbol) -> Arc:
    """Mute the next attack within the negation window and the same clause. A double negation cancels out."""
    if symbol == Symbol.NOT:
        return Arc(0 if remaining_window else _NEGATION_WINDOW, symbol)
    if remaining_window and symbol in ATTACK_WEIGHTS:
        return _mute_attack(0, symbol)
    return Arc(0 if symbol in CLAUSE_ENDS else max(remaining_window - 1, 0), symbol)


def _reported_speech_transition(mode: str, symbol: Symbol) -> Arc:
    """Mute attacks after a reporting verb, until the end of the sentence or of the quotation it introduces."""
    if mode != "direct" and symbol in ATTACK_WEIGHTS:
        return _mute_attack(mode, symbol)
    transitions = {
        ("direct", Symbol.SAYS): "reported",
        ("reported", Symbol.STOP): "direct",
        ("reported", Symbol.QUOTE): "quoted",
        ("quoted", Symbol.QUOTE): "direct",
    }
    return Arc(
        "direct" if symbol == Symbol.LINE else transitions.get((mode, symbol), mode),
        symbol,
    )


def _target_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Add ``TARGET_WEIGHT`` to a clause that contains both an attack and a target, in either order."""
    has_target, has_attack = state
    if symbol in CLAUSE_ENDS:
        return Arc((False, False), symbol, TARGET_WEIGHT * (has_target and has_attack))
    return Arc(
        (
            has_target or symbol in (Symbol.TARGET, Symbol.THREAT),
            has_attack or symbol in ATTACK_WEIGHTS,
        ),
        symbol,
    )


def _mute_attack(state: Hashable, attack: Symbol) -> Arc:
    return Arc(state, Symbol.MUTED, MUTED_WEIGHT - ATTACK_WEIGHTS[attack])


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer((1, False), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer("direct", _reported_speech_transition),
    Transducer((False, False), _target_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that passes the output of ``first`` to ``second``."""

    def step(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
        first_arc = first.step(states[0], symbol)
        second_arc = second.step(states[1], first_arc.symbol)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.symbol,
            first_arc.weight + second_arc.weight,
        )

    return Transducer((first.start, second.start), step)


class ComposedTransducer:
    """A transducer cascade compiled into a transition table indexed by reachable state."""

    def __init__(self, cascade: Sequence[Transducer] = CASCADE):
        grammar = reduce(compose, cascade)
        states, self.arcs = [grammar.start], []
        for state in states:
            arcs = [
                grammar.step(state, symbol)
                for symbol in Symbol
                if symbol <= Symbol.LINE
            ]
            states += dict.fromkeys(
                arc.state for arc in arcs if arc.state not in states
            )
            self.arcs.append(
                [
                    (states.index(arc.state), arc.weight, arc.symbol in CLAUSE_ENDS)
                    for arc in arcs
                ]
            )

    def clauses(self, symbols: Sequence[int]) -> Iterator[tuple[float, int, int]]:
        """Yield (weight, start, end) for each clause in a line that matches the grammar."""
        state, start, clause_weight = 0, 0, 0.0
        for index, symbol in enumerate([*symbols, Symbol.LINE]):
            state, weight, ends_clause = self.arcs[state][symbol]
            clause_weight += weight
            if ends_clause:
                if clause_weight:
                    yield clause_weight, start, index
                start, clause_weight = index + 1, 0.0
