"""Personal data in texts, by patterns and by labelers that learn whom to trust.

Patterns with checks (address form, number ranges, check digits, digit counts)
find e-mail and IP addresses, payment cards and phone numbers; these spans
always stay.  Looser patterns collect further candidates: numbers that miss a
check, local phone numbers, spelled-out addresses, bank and insurance numbers.

Three labelers vote on every candidate, or abstain: the strict pattern, a
gazetteer of words that announce such data, and the characters around it.
Expectation-maximisation over the counts of vote patterns estimates how far
each labeler can be trusted and how likely each candidate is personal data.
A naive Bayes classifier over the span's features is then trained on those
probabilities, and decides which candidates are added.

Votes and features take few values, so what reaches the driver is a table of
their counts over all documents, with at most a few thousand rows.

A null text is empty.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import bind, table, written
from rxlens.llm.spans import apart, listed, matches, number

LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
RANGES = rf"^{OCTET}(?:\.{OCTET}){{3}}$"

LOCAL_PHONE = r"(?<![0-9+(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![0-9-])"
SPELLED_EMAIL = rf"(?<![{LOCAL}])[{LOCAL}]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
BANK = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){3,7}+(?![A-Za-z0-9])"
INSURANCE = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Words that announce personal data, in the languages of the corpus.
ANNOUNCING = (
    "account address call card contact email e-mail fax iban mail mobile phone ssn tel telephone visa "
    "appeler carte compte courriel anrufen karte konto telefon correo cuenta llamar tarjeta telefono"
).split()
LABELERS = ("strict", "announced", "enclosed")
AROUND = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base(text: Column) -> Column:
    digits = text.rlike("[0-9][0-9 -]{12}")
    return F.concat(
        matches(text, EMAIL, "email", 0, lambda v: F.lit(True), text.contains("@")),
        matches(text, IP, "ip", 1, lambda v: v.rlike(RANGES), text.rlike(r"[0-9]\.[0-9]")),
        matches(text, CARD, "card", 2, lambda v: _valid_card(_digits(v)), digits),
        matches(text, PHONE, "phone", 3, lambda v: F.length(_digits(v)).between(10, 15), text.contains("+")),
    )


def _valid_card(digits: Column) -> Column:
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", F.substring(digits, 1, 19))


def _candidates(text: Column) -> Column:
    """Looser matches; a value's votes and features are read from it and the text around it."""

    def always(value: Column) -> Column:
        return F.lit(True)

    return F.concat(
        matches(text, CARD, "card", 2, lambda v: F.length(_digits(v)).between(14, 19), text.rlike("[0-9][0-9 -]{12}")),
        matches(text, LOCAL_PHONE, "phone", 3, always, text.rlike("[0-9]{3}[-. ][0-9]{4}")),
        matches(text, SPELLED_EMAIL, "email", 0, always, text.contains("at)") | text.contains("at]")),
        matches(text, BANK, "bank", 4, always, text.rlike("[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}")),
        matches(text, INSURANCE, "insurance", 5, always, text.rlike("[0-9]-[0-9]{2}-[0-9]{4}")),
    )


def _judged(text: Column, spans: Column) -> Column:
    """Each span with its votes (1 yes, 0 no, null abstains) and its features."""

    def one(s: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(s["start"] - AROUND + 1, F.lit(1)), F.least(s["start"], F.lit(AROUND))))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        return bind(F.struct(before.alias("before"), after.alias("after")), lambda around: judge(s, around["before"], around["after"]))

    def judge(s: Column, before: Column, after: Column) -> Column:
        digits = _digits(s["value"])
        strict = F.when(s["kind"] == "card", _valid_card(digits)).when(s["kind"] == "phone", ~digits.rlike("^[01]"))
        announced = before.rlike(r"(?<![a-z])(?:" + "|".join(ANNOUNCING) + r")[^a-z]{0,12}$")
        apart_from_numbers = ~before.rlike(r"[0-9][^a-z]{0,3}$") & ~after.rlike("[0-9A-Za-z%]")
        issuer = F.when(s["kind"] == "card", digits.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6[05])"))
        return F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"),
            s["value"].alias("value"),
            F.struct(
                strict.cast("int").alias("strict"),
                announced.cast("int").alias("announced"),
                F.when(s["start"] >= 0, apart_from_numbers.cast("int")).alias("enclosed"),
            ).alias("votes"),
            F.struct(
                s["kind"].alias("kind"), F.coalesce(strict, F.lit(False)).alias("valid"), announced.alias("announced"),
                F.coalesce(issuer, F.lit(False)).alias("issuer"), F.least(F.length(s["value"]), F.lit(24)).alias("length"),
            ).alias("features"),
        )

    return F.transform(spans, one)


def reliabilities(counts: dict[tuple, float], rounds: int = 1000) -> tuple[dict[str, tuple[float, float]], dict[tuple, float]]:
    """Expectation-maximisation over vote patterns (a tuple of 1, 0 or None per labeler) and their counts.

    Returns per labeler P(yes | personal) and P(yes | not personal), and per
    pattern the probability of personal data.  Starts from a majority vote.
    """
    chance = {v: (sum(x == 1 for x in v) + 0.5) / (sum(x is not None for x in v) + 1) for v in counts}
    trust = {}
    for _ in range(rounds):
        positive = sum(n * chance[v] for v, n in counts.items())
        prior = (positive + 1) / (sum(counts.values()) + 2)
        for k, name in enumerate(LABELERS):
            rates = []
            for weight in (lambda v: chance[v], lambda v: 1 - chance[v]):
                yes = sum(n * weight(v) for v, n in counts.items() if v[k] == 1)
                rates.append((yes + 1) / (sum(n * weight(v) for v, n in counts.items() if v[k] is not None) + 2))
            trust[name] = tuple(rates)
        for v in counts:
            odds = math.log(prior / (1 - prior))
            for k, name in enumerate(LABELERS):
                if v[k] is not None:
                    true, false = trust[name]
                    odds += math.log(true / false if v[k] else (1 - true) / (1 - false))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return trust, chance


FEATURES = ("kind", "valid", "announced", "issuer", "length")


def classifier(rows: list[tuple[tuple, float, float]]) -> tuple[float, dict[str, dict[str, float]]]:
    """Naive Bayes from (features, count, probability of personal data): prior and weight of each feature value, in log odds."""
    yes, no = sum(n * p for _, n, p in rows), sum(n * (1 - p) for _, n, p in rows)
    weights: dict[str, dict[str, float]] = {}
    for k, name in enumerate(FEATURES):
        values = {str(f[k]).lower() for f, _, _ in rows}
        for value in values:
            own = [(n, p) for f, n, p in rows if str(f[k]).lower() == value]
            true = (sum(n * p for n, p in own) + 1) / (yes + len(values))
            false = (sum(n * (1 - p) for n, p in own) + 1) / (no + len(values))
            weights.setdefault(name, {})[value] = math.log(true / false)
    return math.log((yes + 1) / (no + 1)), weights


def _accepts(features: Column, model: tuple[float, dict[str, dict[str, float]]]) -> Column:
    prior, weights = model
    odds = F.lit(prior)
    for name, values in weights.items():
        own = F.lit(0.0)
        for value, weight in sorted(values.items()):
            own = F.when(features[name].cast("string") == value, F.lit(weight)).otherwise(own)
        odds = odds + own
    return odds > 0


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added): spans found by the checked patterns, and those the classifier adds."""
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("doc_id", "text", _base(text).alias("base"), _candidates(text).alias("loose"))
    judged = written(found.select("doc_id", "base", _judged(text, F.col("loose")).alias("candidates")), "private_spans")
    groups = (
        judged.select(F.explode("candidates").alias("c"))
        .groupBy("c.votes", "c.features")
        .count()
        .collect()  # one row per combination of votes and features
    )
    if not groups:
        return judged.select("doc_id", "base", F.filter("base", lambda s: F.lit(False)).alias("added"))
    votes: dict[tuple, float] = {}
    for g in groups:
        votes[tuple(g["votes"])] = votes.get(tuple(g["votes"]), 0) + g["count"]
    chance = reliabilities(votes)[1]
    model = classifier([(tuple(g["features"]), g["count"], chance[tuple(g["votes"])]) for g in groups])
    accepted = F.transform(
        F.filter("candidates", lambda c: _accepts(c["features"], model)),
        lambda c: F.struct(*[c[k].alias(k) for k in ("start", "rank", "kind", "end", "value")]),
    )
    return judged.select("doc_id", "base", apart(accepted, F.col("base")).alias("added"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and the positions of all spans."""
    return personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[number(F.col("base"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
