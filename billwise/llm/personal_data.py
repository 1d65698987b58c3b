"""Personal data in texts, by patterns and by weakly supervised labelers.

Emails, IP addresses, payment cards and phone numbers follow fixed patterns and
are always reported. Secrets, such as access tokens, have no fixed form: long
strings of letters and digits are candidates, on which three labelers vote (a
pattern of the string, a word list for what stands before it, and the marks
around it). Expectation-maximisation estimates how reliable each labeler is
from how they agree, and a logistic classifier learns from the estimated
probabilities, with the string's shape as further input.

All work on texts is done by Spark's own functions. The driver sees only how
often each combination of votes and shapes occurs, which is at most 2**6 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, stored
from billwise.llm.spans import apart_from, listed, matches, replace_spans

# Kinds in the order of reports. A search goes on where the last match ended (\G) or at the start of a run of
# characters, and never gives characters back, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Long strings of letters and digits that have both.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"
# Words that name a secret when they stand shortly before it.
SECRET_WORDS = (
    "access", "api", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "pwd",
    "secret", "session", "signature", "token",
)
BEFORE = 24

SPAN = "struct<start:int,rank:int,end:int>"
VOTES = ("by_pattern", "by_words", "by_marks")
SHAPES = ("is_long", "one_case", "many_digits")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda acc, i: acc
        + F.when(i % 2 == 1, F.substring(digits, -i, F.lit(1)).cast("int")).otherwise(
            # A doubled digit counts by the sum of its own digits.
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, -i, F.lit(1)).cast("int") + 1)
        ),
    )
    return total % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """The checks that a match of a pattern must pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^(?:{_PART}\.){{3}}{_PART}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans_of(text: Column, kind: str, rank: int) -> Column:
    kept = F.filter(matches(text, PATTERNS[kind]), lambda s: _holds(kind, s["match"]))
    return F.transform(kept, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"]))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns: array of (start, rank of the kind, end), sorted."""
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    # A cheap look for a character that the kind needs spares most texts the search.
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    out = []
    for rank, kind in enumerate(PATTERNS):
        spans = _spans_of(text, kind, rank)
        out.append(F.when(needs.get(kind, text.rlike("[0-9]")), spans).otherwise(none))
    return F.sort_array(F.concat(*out)).cast(f"array<{SPAN}>")


def candidates(text: Column) -> Column:
    """Possible secrets with their votes and shape, each 0 or 1."""

    def judged(s: Column) -> Column:
        match, lower = s["match"], F.lower(s["match"])
        before = F.lower(F.right(s["before"], F.lit(BEFORE)))
        n_digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
        facts = {
            "by_pattern": lower.rlike("^[0-9a-f]{32,}$") | (match.rlike("[A-Z]") & match.rlike("[a-z]") & (n_digits >= 3)),
            "by_words": before.rlike(rf"(?:{'|'.join(SECRET_WORDS)})[a-z]*[^a-z]*$"),
            "by_marks": before.rlike("[=:]\\s*[\"'`]?$|[\"'`]$"),
            "is_long": F.length(match) >= 32,
            "one_case": (match == lower) | (match == F.upper(match)),
            "many_digits": n_digits * 4 >= F.length(match),
        }
        return F.struct(s["start"], s["end"], *[v.cast("int").alias(k) for k, v in facts.items()])

    kinds = ",".join(f"{k}:int" for k in ("start", "end", *VOTES, *SHAPES))
    return F.when(text.rlike("[0-9]"), F.transform(matches(text, CANDIDATE), judged)).otherwise(
        F.expr(f"cast(array() as array<struct<{kinds}>>)")
    )


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with given votes is a secret, by expectation-maximisation.

    Labelers are taken to err independently of each other. The start is the
    share of votes, which also says which of the two groups is the secrets.
    """
    total = sum(counts.values())
    p = {v: min(0.95, max(0.05, sum(v) / len(v))) for v in counts}
    for _ in range(rounds):
        secret = sum(n * p[v] for v, n in counts.items())
        prior = (secret + 1) / (total + 2)
        rates = []
        for k in range(len(VOTES)):
            yes = sum(n * p[v] for v, n in counts.items() if v[k])
            no = sum(n * (1 - p[v]) for v, n in counts.items() if v[k])
            # How often the labeler votes for a secret, and for another string; neither is ever certain.
            rates.append(((yes + 1) / (secret + 2), (no + 1) / (total - secret + 2)))
        for v in counts:
            a, b = prior, 1 - prior
            for vote, (hit, slip) in zip(v, rates):
                a *= hit if vote else 1 - hit
                b *= slip if vote else 1 - slip
            p[v] = a / (a + b)
    return p


def fit_classifier(counts: dict[tuple[int, ...], int], steps: int = 500) -> list[float]:
    """Weights (votes, shapes, constant) of a logistic classifier fitted to the estimated probabilities."""
    votes: dict[tuple[int, ...], int] = {}
    for key, n in counts.items():
        votes[key[: len(VOTES)]] = votes.get(key[: len(VOTES)], 0) + n
    p = estimate_reliability(votes)
    total = sum(counts.values())
    weights = [0.0] * (len(VOTES) + len(SHAPES) + 1)
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for key, n in counts.items():
            x = (*key, 1)
            guess = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x))))
            for k, f in enumerate(x):
                slope[k] += (guess - p[key[: len(VOTES)]]) * f * n / total
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (start, rank, end) in order of place.

    ``rank`` is the place of the kind in KINDS; places count code points from
    0, the end exclusive. ``base`` has the spans of fixed patterns; ``spans``
    has these and the secrets that touch none of them. A null text counts as
    empty and has no spans. ``keep`` names the input columns that are returned,
    by default all; input columns ``base`` and ``spans`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    names = [c for c in (keep or docs.columns) if c not in ("base", "spans")]
    rows = docs.select(*names, base_spans(text).alias("base"), candidates(text).alias("_candidates"))
    rows = stored(rows, "personal-data")
    facts = [*VOTES, *SHAPES]
    one = rows.select(F.explode("_candidates").alias("c"))
    seen = one.groupBy(*[F.col(f"c.{f}").alias(f) for f in facts]).count().collect()
    weights = fit_classifier({tuple(r[f] for f in facts): r["count"] for r in seen}) if seen else [0.0] * (len(facts) + 1)

    def is_secret(c: Column) -> Column:
        score = F.lit(weights[-1])
        for f, w in zip(facts, weights):
            score = score + c[f] * w
        return score > 0

    secrets = F.transform(
        apart_from(F.filter("_candidates", is_secret), F.col("base")),
        lambda c: F.struct(c["start"], F.lit(KINDS.index("secret")).alias("rank"), c["end"]),
    )
    return rows.withColumn("spans", F.sort_array(F.concat("base", secrets))).drop("_candidates")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``<email>``; null texts stay null.

    Other columns stay as they are, whatever their names.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"), keep=["row"])
    text = replace_spans(F.col("row.text"), F.col("spans"), lambda s: F.get(names, s["rank"]))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")

    found = find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)],
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )
