"""Secrets in texts: credential patterns, and strings too random to be language.

Three patterns find assignments (``token = "..."``), access keys and long
hexadecimal strings.  Other strings of 20 or more key characters are candidates:
a window slides over each, keeping a count per character, so that a step updates
the window's Shannon entropy from two counts.  A string whose most random
window reaches the threshold of its character class is reported as ``entropy``,
unless the allow-list knows its form or the patterns have found it already.

A null text is empty.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import bind, table
from rxlens.llm.spans import apart, listed, matches, number

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# Character class -> its strings, and the entropy in bits per character above which a window is random.
CLASSES = {
    "hexadecimal": ("^[0-9A-Fa-f]+$", 3.0),
    "letters and digits": ("^[A-Za-z0-9]+$", 3.6),
    "base64": ("^[A-Za-z0-9+/_-]+$", 3.7),
}

# Letters that read as words: never six consonant sounds in a row, nor a lone small letter between capitals.
WORDS = r"(?!.*(?i:(?>sch|ch|ck|ph|sh|th|[b-df-hj-np-tv-xz]){6}))(?!.*[A-Z][a-z][A-Z])"

# Forms that are random or long but no secrets.
ALLOWED = (
    r"^[0-9_+/-]+$",  # numbers, dates, ranges
    rf"^{WORDS}[A-Za-z_+/-]+$",  # words, paths, rules
    r"^[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$",  # UUIDs
    rf"^{WORDS}(?:[A-Za-z]+[0-9]{{0,4}}[-_/]+)*+(?:[A-Za-z]+[0-9]{{0,4}}|[0-9]{{1,8}})$",  # words with short numbers, joined
)


def window_entropy(value: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of a window of the string."""

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def slide(p: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            enters, leaves = F.get(p, at), F.coalesce(F.get(p, at - WINDOW), F.lit(0))
            old = F.coalesce(F.get(state["counts"], leaves - 1), F.lit(0))
            new = F.get(state["counts"], enters - 1) - F.when(enters == leaves, 1).otherwise(0)
            total = state["total"] - term(old) + term(F.greatest(old - 1, F.lit(0))) - term(new) + term(new + 1)
            counts = F.transform(
                state["counts"],
                lambda c, i: c + F.when(i == enters - 1, 1).otherwise(0) - F.when(i == leaves - 1, 1).otherwise(0),
            )
            full = F.when(at >= WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(F.lit(0.0))
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["most"], full).alias("most"))

        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(p) - 1), start, step, lambda state: state["most"])

    return bind(places, slide)


def _random(value: Column) -> Column:
    """Whether a candidate is neither allowed nor below its class's threshold."""
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | value.rlike(form)
    least = F.coalesce(*[F.when(value.rlike(form), F.lit(bits)) for form, bits in CLASSES.values()], F.lit(99.0))
    return F.when(allowed, False).otherwise(window_entropy(value) >= least)


def secrets(docs: DataFrame) -> DataFrame:
    """(document, base, added): spans found by the patterns, and those that entropy adds."""
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    lowered = F.lower(text)
    named = lowered.contains("passw") | lowered.contains("secret") | lowered.contains("token") | lowered.contains("api")
    base = F.concat(
        matches(text, ASSIGN, "assign", 0, lambda v: F.length(F.regexp_extract(v, ASSIGNED, 1)) >= 6, named),
        matches(text, ACCESS, "access", 1, lambda v: F.lit(True), text.contains("AKIA")),
        matches(text, HEX, "hex", 2, lambda v: F.lit(True), text.rlike(HEX)),
    )
    candidates = matches(text, CANDIDATE, "entropy", 3, _random, text.rlike(CANDIDATE))
    found = rows.select("document", base.alias("base"), candidates.alias("candidates"))
    return found.select("document", "base", apart(F.col("candidates"), F.col("base")).alias("added"))


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern and the positions of all spans."""
    return secrets(table(spark, data_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"),
        *[number(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
