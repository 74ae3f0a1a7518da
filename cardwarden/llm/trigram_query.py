"""Compile a regular expression into a Boolean query over the trigrams any match must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII, so one index serves both case-sensitive and case-insensitive rules. The query can produce
false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """An AND of `terms` if `every` is true, otherwise an OR. Terms are trigrams or subqueries."""

    every: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a regex pattern.

    Returns `MATCH_ALL` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if re.search(r"\[[^\]]*(\[|&&)|\(\?[a-z]*u", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's set of exact strings to a query, or return a query unchanged."""
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable) -> set[str] | Query:
    """Concatenate adjacent nodes' exact strings while the product fits in `MAX_EXACT_STRINGS`."""
    conjuncts: list[Query] = []
    exact_strings = {""}
    for node_result in (_part(*node) for node in nodes):
        if isinstance(node_result, Query):
            conjuncts += [_as_query(exact_strings), node_result]
            exact_strings = {""}
        elif len(exact_strings) * len(node_result) > MAX_EXACT_STRINGS:
            conjuncts.append(_as_query(exact_strings))
            exact_strings = node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _all_of([*conjuncts, _as_query(exact_strings)]) if conjuncts else exact_strings
    )


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _part(opcode, argument) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL if " " <= chr(argument) <= "~":
            return {chr(argument).lower()}
        case syntax.IN:
            return _analyze_alternation([_part(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(*argument)
    return MATCH_ALL


def _analyze_repeat(min_count: int, max_count: int, body: Iterable) -> set[str] | Query:
    if (min_count, max_count) == (0, 1):
        return _analyze_alternation([{""}, _analyze_sequence(body)])
    required = _analyze_sequence(list(body) * min(min_count, 3))
    return required if min_count == max_count <= 3 else _as_query(required)
