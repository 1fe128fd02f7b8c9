"""Boolean trigram queries derived from regular expressions.

Python's own parser takes an expression apart. Neighbouring letters, small sets of letters,
optional parts and alternatives are multiplied out into the strings of which a match must contain
one. The query asks for all trigrams of one of them, or all of another.
"""

from __future__ import annotations

import re
from re import _constants as op, _parser

#: Strings multiplied out per stretch of an expression; longer lists end the stretch.
MOST_STRINGS = 16
_REPEATS = (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT)


def _exact(kind: object, value: object) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        found = {chr(v).lower() for _, v in value}
    elif kind is op.SUBPATTERN:
        found = _exact_all(value[-1])
    elif kind is op.BRANCH:
        each = [_exact_all(branch) for branch in value[1]]
        found = None if None in each else set().union(*each)
    elif kind in _REPEATS and value[1] == 1:
        found = _exact_all(value[2])
        found = found and (found if value[0] else found | {""})
    else:
        found = None
    return found if found and len(found) <= MOST_STRINGS else None


def _exact_all(parts) -> set[str] | None:
    strings = {""}
    for kind, value in parts:
        found = _exact(kind, value)
        if found is None or len(strings) * len(found) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in found}
    return strings


def _shortest(strings: set[str]) -> tuple[int, int]:
    return min(map(len, strings)), -len(strings)


def _mandatory(parts) -> set[str]:
    """The strings of the stretch that says most; a match contains one of them."""
    best, stretch = {""}, {""}
    for kind, value in parts:
        found = _exact(kind, value)
        if found and len(stretch) * len(found) <= MOST_STRINGS:
            stretch = {a + b for a in stretch for b in found}
        else:
            stretch = found or {""}
            if kind is op.SUBPATTERN:
                best = max(best, _mandatory(value[-1]), key=_shortest)
            elif kind in _REPEATS and value[0] > 0:
                best = max(best, _mandatory(value[2]), key=_shortest)
        best = max(best, stretch, key=_shortest)
    return best


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams that a text must have all of to match ``pattern``.
    Empty if some match has no certain trigram, or if only Java can read the expression: then
    every text has to be searched."""
    try:
        strings = _mandatory(_parser.parse(pattern))
    except re.error:
        return []
    if min(map(len, strings)) < 3:
        return []
    return [sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(strings)]
