"""Derive the trigrams that a text must contain to match a regular expression.

A trigram is three lowercased ASCII characters. Queries may produce false positives, but never false
negatives. Patterns are parsed with Python's ``re`` module.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 6

# Syntax that Python accepts but interprets differently from Java: class intersections, \v, octal
# escapes, the u and x flags, and nested classes.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\\[v0]|\(\?[a-z]*[ux]|\[\^?\]?(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``parts``, or an OR if ``any_part`` is set. Each part is a trigram or a subquery."""

    parts: frozenset[str | TrigramQuery] = frozenset()
    any_part: bool = False

    @property
    def trigrams(self) -> set[str]:
        nested = (
            {part} if isinstance(part, str) else part.trigrams for part in self.parts
        )
        return set().union(*nested)


MATCH_ALL = TrigramQuery()

# Analysis result for a subexpression: the set of all strings it matches, or else a trigram query.
_MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query for a pattern, or ``MATCH_ALL`` if no required trigrams can be derived."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        parsed = _parser.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    """Analyze a concatenation by enumerating the strings it matches.

    If the set would grow too large or an item cannot be enumerated, flush the set to a query and
    start a new one.
    """
    required, strings = [], {""}
    for opcode, operand in items:
        for info in _analyze_item(opcode.name, operand):
            if isinstance(info, TrigramQuery):
                required += [_as_query(strings), info]
                strings = {""}
            elif len(strings) * len(info) > _MAX_EXACT_STRINGS:
                required.append(_as_query(strings))
                strings = info
            else:
                strings = {prefix + suffix for prefix in strings for suffix in info}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyze_item(opcode: str, operand) -> list[_MatchInfo]:
    """Return match info for the consecutive subexpressions that a parse tree node expands to."""
    match opcode:
        case "LITERAL":
            return [_analyze_char_class([(operand, operand)])]
        case "IN" if all(kind.name in ("LITERAL", "RANGE") for kind, _ in operand):
            ranges = (
                value if kind.name == "RANGE" else (value, value)
                for kind, value in operand
            )
            return [_analyze_char_class(list(ranges))]
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return []
        case "SUBPATTERN":
            return [_analyze_sequence(operand[-1])]
        case "BRANCH":
            return [
                _analyze_alternation(
                    [_analyze_sequence(branch) for branch in operand[-1]]
                )
            ]
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return [_analyze_alternation([{""}, _analyze_sequence(body)])]
            repeats = [_analyze_sequence(body)] * min(min_repeats, 3)
            return (
                repeats
                if max_repeats == len(repeats)
                else [*repeats, MATCH_ALL, *repeats]
            )
    return [MATCH_ALL]


def _analyze_char_class(ranges: list[tuple[int, int]]) -> _MatchInfo:
    if any(last > 127 for _, last in ranges):
        return MATCH_ALL
    chars = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of([_as_query(branch) for branch in branches])


def _as_query(info: _MatchInfo) -> TrigramQuery:
    if isinstance(info, TrigramQuery):
        return info
    clauses = {
        frozenset(string[i : i + 3] for i in range(len(string) - 2)) for string in info
    }
    return _any_of(
        [
            TrigramQuery(clause)
            for clause in clauses
            if not any(other < clause for other in clauses)
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(parts)


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return (
        queries[0]
        if len(queries) == 1
        else TrigramQuery(frozenset(queries), any_part=True)
    )
