"""Trigram inverted index and Boolean queries for prefiltering regex searches.

The approach is from Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and
queries are case-insensitive, so a query selects a superset of the texts that its regex matches.

Patterns are parsed with `re._parser`, a private CPython module available under this name since 3.11.
Unsupported constructs are treated as requiring no trigrams.
"""

import operator
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    lower,
    size,
    when,
)

from invoice_chaser.operators.skew import aggregate_per_key

# Maximum number of exact strings to enumerate for a subexpression.
MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR over `parts`, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, has_trigram: Callable[[str], Column | bool]) -> Column | bool:
        """Evaluate the query, using `has_trigram` to test for each trigram."""
        values = [
            has_trigram(part) if isinstance(part, str) else part.holds(has_trigram)
            for part in self.parts
        ]
        return (
            reduce(operator.and_ if self.needs_all else operator.or_, values)
            if values
            else self.needs_all
        )


MATCH_ALL = TrigramQuery(True, ())


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern must have the same semantics in Python, which parses it here, and Java, which executes it.
    """
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def find_query_trigrams(
    lowercase_text: Column, queries: Iterable[TrigramQuery]
) -> Column:
    """Return an array of the query trigrams that occur in `lowercase_text`."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    return array_compact(
        array(
            *(when(lowercase_text.contains(trigram), trigram) for trigram in trigrams)
        )
    )


def match_queries(trigrams: Column, queries: Mapping[str, TrigramQuery]) -> Column:
    """Return the names of the queries satisfied by a text's `trigrams`."""
    matches = [
        when(query.holds(lambda trigram: array_contains(trigrams, trigram)), name)
        for name, query in queries.items()
    ]
    return array_compact(array(*matches))


def build_trigram_index(
    texts: DataFrame, key: str, queries: Iterable[TrigramQuery]
) -> DataFrame:
    """Index the `text` column on the query trigrams, with one row per `trigram` and `key` of a text containing it."""
    lowercase_df = texts.select(key, lower("text").alias("lowered"))
    return lowercase_df.select(
        explode(find_query_trigrams(col("lowered"), queries)).alias("trigram"), key
    )


def candidates(
    index: DataFrame, key: str, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Evaluate queries against the index, returning each matching `key` with the names of its matched `queries`."""
    trigrams_by_key = aggregate_per_key(
        index, [key], collect_set("trigram").alias("held")
    )
    return trigrams_by_key.select(
        key, match_queries(col("held"), queries).alias("queries")
    ).filter(size("queries") > 0)


def _combine_queries(
    needs_all: bool, parts: Iterable[str | TrigramQuery]
) -> TrigramQuery:
    distinct_parts = dict.fromkeys(parts)
    if MATCH_ALL in distinct_parts and not needs_all:
        return MATCH_ALL
    operands = tuple(part for part in distinct_parts if part != MATCH_ALL)
    return (
        operands[0]
        if len(operands) == 1 and isinstance(operands[0], TrigramQuery)
        else TrigramQuery(needs_all, operands)
    )


def _to_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a set of exact strings to a trigram query. An existing query is returned unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    alternatives = (
        _combine_queries(True, (text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )
    return _combine_queries(False, alternatives)


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Derive the exact strings or a trigram query for a concatenation of regex nodes."""
    exact_strings, clauses = {""}, []
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            clauses += [_to_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            clauses.append(_to_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _combine_queries(True, [*clauses, _to_query(exact_strings)])
        if clauses
        else exact_strings
    )


def _analyze_node(opcode: object, argument: object) -> set[str] | TrigramQuery:
    """Derive the exact strings or a trigram query for one node of Python's regex parse tree."""
    match opcode, argument:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, nodes):
            return _analyze_sequence(nodes)
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, nodes)):
            return _analyze_alternation([{""}, _analyze_sequence(nodes)])
        case ((syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_repeats, _, nodes)):
            return _to_query(_analyze_sequence(list(nodes) * min(min_repeats, 3)))
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return {""}
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact_strings := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _combine_queries(False, map(_to_query, branches))
