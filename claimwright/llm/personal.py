"""Personal data in texts: strict patterns, and what several weak labelers agree on.

E-mail addresses, IP addresses, payment cards and phone numbers that match a
strict pattern are always reported.  Looser candidates, such as phone numbers
without a country code, addresses written with "(at)" or cards with a wrong
check digit, go through weak supervision.  Labelers for format, known values,
context and surroundings vote on every candidate or abstain.
Expectation-maximisation estimates from their agreement alone how reliable each
one is, and a classifier of votes and span size is trained on the resulting
probabilities.  As votes and sizes take few values, the classifier is applied
as a list of accepted combinations.

Everything that touches texts is a column expression.
"""

from __future__ import annotations

import json
import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.sources.storage import stored

KINDS = ("email", "ip", "card", "phone")
# A match starts after a character outside its first part or right after the previous match, so that a
# long run of characters is tried once and not again from each of them.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{1,63}+){1,5}+",
    "phone": r"(?<![0-9A-Za-z+.(-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])",
}
# A text without this has no match of the kind.
NEEDS = {"email": "@", "phone": "+"}

# Values that real data of a kind usually has: top-level domains, country codes, first digits of card issuers.
KNOWN = {
    "email": r"(?i)[. )\]](?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|ca|au)$",
    "ip": r"^(?!0)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+(?:1|7|20|27|3[0-46-9]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(|0)",
}
# Words just before a span that speak for its kind, and those that speak for some other number.
CUES = {"email": r"(?i)\b(?:e-?mail|mail|contact|write)\b", "ip": r"(?i)\b(?:ip|host|server|address)\b",
        "card": r"(?i)\b(?:card|visa|credit|debit|payment)\b", "phone": r"(?i)\b(?:tel|phone|call|fax|mobile|cell|telefon|tél)\b"}
OTHER_CUES = r"(?i)\b(?:order|invoice|version|isbn|ref|id|no|page|section)\b"
CONTEXT_CHARS = 24
LABELERS = 4
SIZES = (8, 14, 20)
ACCEPTED = 0.9

SPAN = "struct<start: int, `end`: int, valid: boolean, pattern: string>"


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches of ``pattern`` in order, with votes; offsets come from the lengths of what lies between."""
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.arrays_zip(between.alias("before"), found.alias("value"), F.slice(between, 2, F.greatest(F.size(found), F.lit(1))).alias("after"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.char_length(row["before"])
        end = start + F.char_length(row["value"])
        value, context = row["value"], F.substring(row["before"], -CONTEXT_CHARS, CONTEXT_CHARS)
        valid = _valid(kind, value) if strict else F.lit(False)
        glued = context.rlike(r"[\p{L}0-9]$") | row["after"].rlike(r"^[\p{L}0-9]")
        known, cue, other = value.rlike(KNOWN[kind]), context.rlike(CUES[kind]), context.rlike(OTHER_CUES)
        bucket = sum((F.char_length(value) >= n).cast("int") for n in SIZES)
        votes = F.concat(F.lit(f"{kind}:"), _vote(valid, ~valid), _vote(known, ~known), _vote(cue, other), _vote(~glued, glued),
                         F.lit(":"), bucket.cast("string"))
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), valid.alias("valid"), votes.alias("pattern"))
        return F.when(value.isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(rows, start, step, lambda s: s["spans"])).otherwise(start["spans"])


def candidates(text: Column) -> Column:
    """A struct with an array of candidate spans for each kind; the strict valid ones are marked."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    fields = []
    for kind in KINDS:
        strict = _spans(text, kind, STRICT[kind], True)
        if kind in NEEDS:
            strict = F.when(F.contains(text, F.lit(NEEDS[kind])), strict).otherwise(F.array().cast(f"array<{SPAN}>"))
        fields.append(strict.alias(kind))
        if kind in LOOSE:
            fields.append(_spans(text, kind, LOOSE[kind], False).alias(f"loose_{kind}"))
    return F.struct(*fields)


def estimate(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that spans with given votes are personal data, by expectation-maximisation.

    Votes are independent given the truth.  The first guess is the share of
    votes in favour, and one imagined span of each outcome keeps rates off 0 and 1.
    """
    belief = {p: (1 + p.count("+")) / (2 + p.count("+") + p.count("-")) for p in counts}
    for _ in range(rounds):
        total = {True: 1.0, False: 1.0}
        seen = {(i, v, t): 1 / 3 for i in range(LABELERS) for v in "+-0" for t in (True, False)}
        for p, n in counts.items():
            for truth, share in ((True, belief[p]), (False, 1 - belief[p])):
                total[truth] += n * share
                for i, v in enumerate(p):
                    seen[i, v, truth] += n * share
        odds = {p: math.log(total[True] / total[False]) + sum(
            math.log(seen[i, v, True] / total[True]) - math.log(seen[i, v, False] / total[False]) for i, v in enumerate(p))
            for p in counts}
        belief = {p: 1 / (1 + math.exp(-max(-50, min(50, o)))) for p, o in odds.items()}
    return belief


def classify(counts: dict[tuple[str, int], int], belief: dict[str, float], rounds: int = 300) -> set[tuple[str, int]]:
    """Accepted (votes, size) combinations of one kind, by logistic regression on the estimated probabilities."""
    def features(votes: str, size: int) -> list[float]:
        return [1.0, *({"+": 1.0, "-": -1.0, "0": 0.0}[v] for v in votes), *(float(size == s) for s in range(len(SIZES) + 1))]

    rows = [(features(v, s), belief[v], n) for (v, s), n in counts.items()]
    total, weights = sum(n for _, _, n in rows), [0.0] * (1 + LABELERS + len(SIZES) + 1)
    chance = lambda x: 1 / (1 + math.exp(-max(-50, min(50, sum(a * b for a, b in zip(weights, x))))))
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for x, p, n in rows:
            error = (chance(x) - p) * n / total
            slope = [g + error * a for g, a in zip(slope, x)]
        weights = [w - g for w, g in zip(weights, slope)]
    return {(v, s) for v in map("".join, product("+-0", repeat=LABELERS)) for s in range(len(SIZES) + 1)
            if chance(features(v, s)) >= ACCEPTED}


def fit(found: DataFrame, column: str = "found") -> list[str]:
    """The accepted vote patterns, learned from the candidates of all texts."""
    spans = F.flatten(F.array(*[F.col(f"{column}.{f}") for f in found.schema[column].dataType.names]))
    counted = found.select(F.explode(spans).alias("s")).groupBy("s.pattern").count().collect()
    own: dict[str, dict[tuple[str, int], int]] = {kind: {} for kind in KINDS}
    votes: dict[str, int] = {}
    for pattern, n in counted:
        kind, v, size = pattern.split(":")
        own[kind][v, int(size)] = n
        votes[v] = votes.get(v, 0) + n
    # Labelers judge alike for all kinds, so a kind without false candidates can't mislead about them.
    belief = estimate(votes)
    return [f"{kind}:{v}:{s}" for kind in KINDS if own[kind] for v, s in sorted(classify(own[kind], belief))]


def accepted_spans(found: Column, patterns: list[str]) -> dict[str, Column]:
    """By kind: strict valid spans, and others with an accepted pattern that overlap none of them."""
    # One JSON literal instead of a literal for each pattern.
    allowed = F.from_json(F.lit(json.dumps(patterns)), "array<string>")
    base = F.flatten(F.array(*[F.filter(found[k], lambda s: s["valid"]) for k in KINDS]))
    out = {}
    for kind in KINDS:
        others = F.concat(F.filter(found[kind], lambda s: ~s["valid"]), *([found[f"loose_{kind}"]] if kind in LOOSE else []))
        free = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        added = F.filter(others, lambda s: F.array_contains(allowed, s["pattern"]) & free(s))
        out[kind] = F.array_sort(F.concat(F.filter(found[kind], lambda s: s["valid"]), added))
    return out


def redact(text: Column, spans: dict[str, Column]) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    def marks(kind: str, of_kind: Column) -> Column:
        mark = F.lit(f"[{kind.upper()}]").alias("mark")
        return F.transform(of_kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark))

    marked = F.array_sort(F.concat(*[marks(kind, s) for kind, s in spans.items()]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(kept, s["mark"])).alias("parts"))) \
            .otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts")))

    end = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    return F.when(F.size(marked) > 0, F.aggregate(marked, start, step, end)).otherwise(text)


def redacted_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; NULL texts stay NULL and other columns as they are."""
    patterns = fit(docs.select(candidates(F.col(text)).alias("found")))
    # The input's columns stay together in one, so none can clash with the candidates.
    found = docs.select(F.struct("*").alias("row"), candidates(F.col(text)).alias("found"))
    clean = redact(F.col("row")[text], accepted_spans(F.col("found"), patterns))
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def listed(spans: dict[str, Column]) -> Column:
    """All spans as kind:start:end, by kind and then in order, joined by commas."""
    def of_kind(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*[of_kind(kind, found) for kind, found in spans.items()]), ",")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict matches, and all spans."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    found = stored(docs.select("doc_id", candidates(F.col("text")).alias("found")), "personal-data")
    spans = accepted_spans(F.col("found"), fit(found))
    base = {k: F.filter(F.col("found")[k], lambda s: s["valid"]) for k in KINDS}
    return found.select("doc_id", *[F.size(base[k]).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
