"""Which trigrams a text must hold before a regular expression can match it."""

from __future__ import annotations

from re import _constants as kind
from re import _parser

# A query is a set of alternatives, each a set of trigrams that must all occur. An empty alternative asks for nothing.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset({frozenset()})
# More spellings than this are not written out.
SPELLINGS = 64


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, of every text that ``pattern`` matches; ANY_TEXT if it has no mandatory ones."""
    return _of_sequence(_parser.parse(pattern))[1]


def _either(queries: list[Query]) -> Query:
    out = frozenset().union(*queries)
    # An alternative that asks for more than another one adds nothing.
    return frozenset(a for a in out if not any(b < a for b in out))


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > SPELLINGS:
        # One of two conditions is still a condition.
        return min(a, b, key=len)
    return _either([frozenset({x | y}) for x in a for y in b])


def _of_words(words: set[str]) -> Query:
    # Where a spelling holds a shorter one, the shorter one says enough.
    words = {w for w in words if not any(v != w and v in w for v in words)}
    # Trigrams side by side, and the last one: those in between would tell little more.
    return _either([frozenset({frozenset(w[i : i + 3] for i in {*range(0, len(w) - 2, 3), len(w) - 3} if i >= 0)}) for w in words])


def _of_sequence(items) -> tuple[set[str] | None, Query]:
    """All spellings of a sequence, if they are few, and its query."""
    words, query, few = {""}, ANY_TEXT, True
    for item in items:
        spelled, needs = _of_item(*item)
        if spelled is not None and len(words) * len(spelled) <= SPELLINGS:
            words = {a + b for a in words for b in spelled}
        else:
            query = _both(_both(query, _of_words(words)), needs)
            words, few = {""}, False
    query = _both(query, _of_words(words))
    return (words if few else None), query


def _of_item(op, value) -> tuple[set[str] | None, Query]:
    if op is kind.LITERAL:
        return {chr(value).lower()}, ANY_TEXT
    if op is kind.IN and all(o is kind.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}, ANY_TEXT
    if op is kind.SUBPATTERN:
        return _of_sequence(value[-1])
    if op is kind.ATOMIC_GROUP:
        return _of_sequence(value)
    if op is kind.BRANCH:
        parts = [_of_sequence(branch) for branch in value[1]]
        query = _either([q for _, q in parts])
        if any(words is None for words, _ in parts):
            return None, query
        return set().union(*[words for words, _ in parts]), query
    if op in (kind.MAX_REPEAT, kind.MIN_REPEAT, kind.POSSESSIVE_REPEAT):
        least, most, part = value
        words, query = _of_sequence(part)
        if (least, most) == (0, 1) and words is not None:
            return words | {""}, ANY_TEXT
        return None, query if least else ANY_TEXT
    if op in (kind.AT, kind.ASSERT, kind.ASSERT_NOT):
        return {""}, ANY_TEXT
    return None, ANY_TEXT
