"""Quality rules as a short-circuit cascade, cheapest rejections first.

Every rule reads a few statistics of a text. A sample of the documents gives
each rule's cost and the share that it rejects; rules then run in the order of
rejections per second, and a document leaves at the first rule that it fails.
The order changes the time spent, never the verdict: a document is kept only
if it passes every rule.
"""

from __future__ import annotations

import functools
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billwise.llm.common import read_table, spread_sample, text_batches

SYMBOLS = "#*$%&|<>"
# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"
SAMPLE_ROWS = 1000


class Text:
    """A text with its statistics, each worked out when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @functools.cached_property
    def words(self) -> list[bytes]:
        # Splitting bytes splits at exactly the characters of SPACES.
        return self.text.encode().split()

    @functools.cached_property
    def n_words(self) -> int:
        return len(self.words)

    @functools.cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @functools.cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @functools.cached_property
    def n_dup_lines(self) -> int:
        lines = self.text.split("\n")
        if len(lines) == 1 or len(set(lines)) == len(lines):
            return 0
        lines = [x for x in lines if x.strip(SPACES)]
        return len(lines) - len(set(lines))

    @functools.cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three words that occurs at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered, until = 0, 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                covered += at + 3 - max(at, until)
                until = at + 3
        return covered

    @functools.cached_property
    def upper_share(self) -> float:
        upper = len(re.findall(r"[A-Z]", self.text))
        return upper / max(1, self.word_chars)


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for a text that the rule rejects; ``base`` rules also count as ``base_failed``."""

    name: str
    fails: Callable[[Text], bool]
    base: bool = False


RULES = (
    Rule("few_words", lambda t: t.n_words < 50, base=True),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * t.n_words, base=True),
    Rule("symbols", lambda t: 100 * t.n_symbols > 10 * t.n_words),
    Rule("duplicate_lines", lambda t: 100 * t.n_dup_lines > 50 * (t.text.count("\n") + 1)),
    Rule("upper_case", lambda t: t.upper_share > 0.3),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 25 * t.n_words),
)


@dataclass
class Cascade:
    """Rules in the order in which they run, and what the sample said of each: seconds per text, share rejected."""

    rules: tuple[Rule, ...]
    measured: dict[str, tuple[float, float]] = field(default_factory=dict)

    def keeps(self, text: Text) -> bool:
        return not any(rule.fails(text) for rule in self.rules)


def order_rules(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> Cascade:
    """Rules by the rejections that a second of their work brings on ``texts``, most first."""
    measured = {}
    for rule in rules:
        began, rejected = time.perf_counter(), 0
        for text in texts:
            rejected += rule.fails(Text(text))
        n = max(1, len(texts))
        measured[rule.name] = ((time.perf_counter() - began) / n, rejected / n)
    gain = {name: share / max(cost, 1e-9) for name, (cost, share) in measured.items()}
    return Cascade(tuple(sorted(rules, key=lambda r: -gain[r.name])), measured)


def fit_cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> Cascade:
    """The cascade for ``docs``, measured on about ``sample_rows`` documents spread over the table."""
    sample = spread_sample(docs.select("doc_id", "text"), sample_rows, "doc_id", "text").select("text")
    return order_rules([r["text"] for r in sample.collect()], rules)


_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure_task(batches: Iterator[pa.RecordBatch], order: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    by_name = {r.name: r for r in RULES}
    cascade = Cascade(tuple(by_name[n] for n in order))
    base = [r for r in RULES if r.base]
    for doc_ids, texts in text_batches(batches, 2048):
        rows = []
        for text in texts:
            t = Text(text)
            failed = any(r.fails(t) for r in base)
            rows.append((*(getattr(t, s) for s in _STATS), failed, not failed and cascade.keeps(t)))
        columns = [pa.array(doc_ids, pa.int64())]
        columns += [pa.array(c, pa.bool_() if i >= len(_STATS) else pa.int64()) for i, c in enumerate(zip(*rows))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_STATS, "base_failed", "kept"])


def measure_documents(docs: DataFrame, cascade: Cascade | None = None) -> DataFrame:
    """Statistics and verdict of every document: one row per row of ``docs`` (``doc_id``, ``text``).

    A null or empty text has no words, so it fails. An empty table gives no rows.
    """
    order = tuple(r.name for r in (cascade or fit_cascade(docs)).rules)
    return docs.select("doc_id", "text").mapInArrow(
        functools.partial(_measure_task, order=order),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )


def _filter_task(batches: Iterator[pa.RecordBatch], order: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    by_name = {r.name: r for r in RULES}
    cascade = Cascade(tuple(by_name[n] for n in order))
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        yield batch.filter(pa.array([cascade.keeps(Text(t.as_py())) for t in texts], pa.bool_()))


def keep_good_documents(docs: DataFrame, cascade: Cascade | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, columns unchanged."""
    order = tuple(r.name for r in (cascade or fit_cascade(docs)).rules)
    return docs.mapInArrow(functools.partial(_filter_task, order=order), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and which ones the rules keep."""
    return measure_documents(read_table(spark, folder, "documents"))
