"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers read and rewrite the roles of a text's tokens. ``INSULTS`` and ``THREATS``
tag attacks, ``TARGETS`` converts them to matches with a higher weight when aimed at a person, and
``NEGATION`` and ``REPORTED_SPEECH`` down-weight the matches in their scope. Weights multiply. All
five are composed into one deterministic transducer, so a text is scored in a single pass.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate

import numpy as np


class Role(IntEnum):
    """A token's role in the grammar. ``ATTACK`` and ``MATCH`` are only emitted by transducers."""

    OTHER = 0
    INSULT = 1
    HARM = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    PAUSE = 8
    STOP = 9
    LINE_END = 10
    ATTACK = 11
    MATCH = 12


# Built-in tokens for each role. Labeled data adds further insults, in any language.
ROLE_TOKENS = {
    Role.INSULT: "idiot idiots moron morons imbecile cretin jerk bastard asshole stupid".split(),
    Role.HARM: "kill murder hurt stab shoot strangle punch beat destroy".split(),
    Role.INTENT: "i'll we'll will shall gonna going wanna".split(),
    Role.TARGET: "you your you're yourself yourselves him her them he's she's they're".split(),
    Role.NEGATION: "not never isn't aren't wasn't weren't ain't won't don't wouldn't".split(),
    Role.REPORT: "said says wrote writes called told shouted claimed quoted posted".split(),
    Role.QUOTE: ['"'],
    Role.PAUSE: [",", ":", "but"],
    Role.STOP: [".", "!", "?", ";"],
    Role.LINE_END: ["\n"],
}

_CLAUSE_ENDS = (Role.STOP, Role.LINE_END)
_INTENT_REACH = 3
_TARGET_REACH = 4
_OBJECT_REACH = 2
_NEGATION_REACH = 3
_AIMED, _NEGATED, _REPORTED = 3.0, 0.1, 0.2

Step = Callable[[Hashable, Role], tuple[Hashable, Role, float]]


@dataclass(frozen=True)
class Transducer:
    """Transition tables indexed by state and input role: next state, output role and weight."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, initial_state: Hashable, step: Step) -> "Transducer":
        """Build the tables for all states reachable from ``initial_state``, which becomes state 0."""
        states, arcs = [initial_state], []
        for state in states:
            for role in Role:
                next_state, output, weight = step(state, role)
                if next_state not in states:
                    states.append(next_state)
                arcs.append((states.index(next_state), output, weight))
        return cls(*(np.reshape(column, (-1, len(Role))) for column in zip(*arcs)))

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def step(state: tuple[int, int], role: Role):
            first_arc = state[0], role
            second_arc = state[1], self.outputs[first_arc]
            next_state = self.targets[first_arc], other.targets[second_arc]
            return (
                next_state,
                other.outputs[second_arc],
                self.weights[first_arc] * other.weights[second_arc],
            )

        return Transducer.of((0, 0), step)

    def run(self, roles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output role and weight for each token."""
        transitions = self.targets.tolist()
        states = accumulate(
            roles.tolist(), lambda state, role: transitions[state][role], initial=0
        )
        arcs = np.fromiter(states, np.int64, len(roles)), roles
        return self.outputs[arcs], self.weights[arcs]


def _insult_step(state: None, role: Role):
    return state, Role.ATTACK if role == Role.INSULT else role, 1.0


def _threat_step(reach: int, role: Role):
    """Tag a harm verb as an attack only if it closely follows an intent word: "I will hurt"."""
    output = Role.ATTACK if role == Role.HARM and reach else role
    return (
        _INTENT_REACH if role == Role.INTENT else _decay_scope(reach, role),
        output,
        1.0,
    )


def _target_step(state: tuple[int, int], role: Role):
    """Up-weight an attack with a target before it ("you are a ...") or after it ("... hurt you")."""
    target_reach, object_reach = state
    if role == Role.ATTACK and target_reach:
        return (target_reach, 0), Role.MATCH, _AIMED
    if role == Role.ATTACK:
        return (0, _OBJECT_REACH), Role.MATCH, 1.0
    if role == Role.TARGET and object_reach:
        return (_TARGET_REACH, 0), Role.MATCH, _AIMED - 1
    if role == Role.TARGET:
        return (_TARGET_REACH, 0), role, 1.0
    return (
        (_decay_scope(target_reach, role), _decay_scope(object_reach, role)),
        role,
        1.0,
    )


def _negation_step(reach: int, role: Role):
    """Down-weight negated matches.

    A negation's scope is the next few words up to a pause, plus the object of a negated attack.
    """
    if role == Role.MATCH and reach:
        return _OBJECT_REACH, role, _NEGATED
    if role == Role.NEGATION:
        return _NEGATION_REACH, role, 1.0
    return 0 if role == Role.PAUSE else _decay_scope(reach, role), role, 1.0


def _reported_speech_step(state: tuple[bool, bool], role: Role):
    """Down-weight matches in reported speech or quotations.

    A reporting verb's scope is the rest of its clause. An unclosed quotation ends with its line.
    """
    is_reported, is_quoted = state
    weight = _REPORTED if role == Role.MATCH and (is_reported or is_quoted) else 1.0
    is_reported = role == Role.REPORT or is_reported and role not in _CLAUSE_ENDS
    is_quoted = is_quoted != (role == Role.QUOTE) and role != Role.LINE_END
    return (is_reported, is_quoted), role, weight


def _decay_scope(reach: int, role: Role) -> int:
    return 0 if role in _CLAUSE_ENDS else max(reach - 1, 0)


INSULTS = Transducer.of(None, _insult_step)
THREATS = Transducer.of(0, _threat_step)
TARGETS = Transducer.of((0, 0), _target_step)
NEGATION = Transducer.of(0, _negation_step)
REPORTED_SPEECH = Transducer.of((False, False), _reported_speech_step)
CASCADE = (INSULTS, THREATS, TARGETS, NEGATION, REPORTED_SPEECH)
GRAMMAR = reduce(Transducer.then, CASCADE)
