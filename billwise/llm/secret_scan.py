"""Passwords, keys and tokens in texts, by rules that an inverted index of trigrams narrows down.

1. Each rule is a regular expression. From it follows which trigrams a text
   must hold for the rule to match, as alternatives of trigrams.
2. The index lists, for each of these trigrams, the texts that hold it. Where
   the lists of all trigrams of an alternative meet, the rule may match.
3. Only those rules are run on a text. A rule without mandatory trigrams runs
   on every text.

All of it is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table
from billwise.llm.spans import listed, matches
from billwise.llm.trigram_queries import ANY_TEXT, trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
)
# Credentials whose published formats begin with a fixed mark.
RULES = BASE_RULES + (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}+"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}+"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{24,}+"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]++ ){0,3}PRIVATE KEY-----"),
    Rule("login", r"://[^/\s:@]++:[^/\s:@]++@"),
)

_KEY = "_text_key"


def _text_key(text: Column) -> Column:
    """Groups equal texts. Two texts that share a key by chance only have more rules run on them."""
    return F.xxhash64(text)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (``trigram``, text key) of ``docs``, for the given trigrams in lower case."""
    text = F.coalesce("text", F.lit(""))
    lower = docs.select(_text_key(text).alias(_KEY), F.lower(text).alias("_lower"))
    held = F.explode(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(_KEY, held.alias("trigram")).where("trigram is not null")


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per text key: ``_rules``, the kinds of the rules with mandatory trigrams that may match."""
    wanted = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        if query != ANY_TEXT:
            for number, alternative in enumerate(sorted(query, key=sorted)):
                # One bit for each trigram in a 64-bit number; fewer trigrams only let more texts through.
                trigrams = sorted(alternative)[:62]
                wanted += [(rule.kind, number, t, 1 << bit, (1 << len(trigrams)) - 1) for bit, t in enumerate(trigrams)]
    asked = docs.sparkSession.createDataFrame(wanted, "kind string, number int, trigram string, bit bigint, all_bits bigint")
    # As many rows as the rules have trigrams.
    postings = trigram_index(docs, sorted({w[2] for w in wanted})).join(F.broadcast(asked), "trigram")
    met = postings.groupBy(_KEY, "kind", "number").agg(F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
    return met.where("bits = all_bits").groupBy(_KEY).agg(F.collect_set("kind").alias("_rules"))


def _spans_of(text: Column, rank: int, rule: Rule) -> Column:
    counted = F.filter(
        matches(text, rule.pattern),
        lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least if rule.least else F.lit(True),
    )
    spans = F.transform(counted, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"]))
    if trigram_query(rule.pattern) == ANY_TEXT:
        return spans
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")
    return F.when(F.array_contains("_rules", F.lit(rule.kind)), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: array of (start, rank, end) in order of place.

    ``rank`` is the place of the rule in ``rules``. Places count code points
    from 0, the end exclusive. Each rule takes its matches from left to right;
    those of different rules may overlap. A null or empty text has no spans,
    repeated rows have the same ones, and an input column ``spans`` is replaced.
    """
    names = [c for c in docs.columns if c != "spans"]
    text = F.coalesce("text", F.lit(""))
    found = [_spans_of(text, rank, rule) for rank, rule in enumerate(rules)]
    rows = docs.select(*names, _text_key(text).alias(_KEY)).join(candidate_rules(docs, rules), _KEY, "left")
    # The text moves once, to meet the rules that may match it.
    return rows.select(*names, F.sort_array(F.concat(*found)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    kinds = tuple(r.kind for r in RULES)

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans", base.alias("base"))
    return found.select(
        "doc_id",
        *[count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)],
        F.sha2(listed(F.col("base"), kinds), 256).alias("base_sha256"),
        listed(F.col("spans"), kinds).alias("spans"),
    )
