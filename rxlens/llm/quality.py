"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps its measurements
and one bit per failed rule, so a policy (a versioned set of rules) is a bit
mask: applying another version, or asking what each rule alone removes, reads
the ledger and never the texts again.

Null and empty texts have no words and fail ``few_words``.  Repeated rows are
judged alike.  Other columns of the input are kept in ``document``, so their
names cannot clash with the ledger's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import WHITE_SPACE, bind, table

WINDOW = 5

# Bit number of each rule; numbers are never reused, so old ledgers stay readable.
RULES = {
    "few_words": 0,
    "repeated_windows": 1,
    "symbols": 2,
    "capitals": 3,
    "duplicate_lines": 4,
    "word_length": 5,
}

# Policy version -> rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "capitals", "duplicate_lines", "word_length"),
}
BASE_POLICY, LATEST_POLICY = 1, 2


def policy_mask(version: int) -> int:
    return sum(1 << RULES[rule] for rule in POLICIES[version])


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _covered(starts: Column) -> Column:
    """Positions covered by windows at the given ascending starts."""
    return bind(
        starts,
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ),
    )


def _repeated_starts(windows: Column) -> Column:
    """Ascending positions of the array's values that occur more than once in it."""
    return bind(
        F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))),
        lambda s: F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda x, i: F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))
                    | ((i > 0) & F.coalesce(F.get(s, F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"], F.lit(False))),
                ),
                lambda x: x["at"],
            )
        ),
    )


def repeat_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    Windows are compared by 64-bit hash within one text.  Only a text that has
    a repeated window at all pays for finding its positions.
    """
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = bind(
        hashed,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        ),
    )
    counted = bind(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            _covered(_repeated_starts(w))
        ),
    )
    return F.when(F.size(tokens) >= WINDOW, counted).otherwise(F.lit(0).cast("long"))


def _count(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """Rows (document, measurements, failed): failed has the bit of every failed rule set."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.struct("*").alias("document"), text.alias("text"), words(text).alias("tokens"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    measured = base.select(
        "document",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bind(lines, F.size).cast("long").alias("n_text_lines"),
        _count(F.col("text"), capitals).alias("n_capitals"),
        repeat_words(F.col("tokens")).alias("n_repeat_words"),
    )
    n = F.col("n_words")
    failures = {
        "few_words": n < 10,
        "repeated_windows": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 10 * F.col("n_symbols") > 6 * n,
        "capitals": 2 * F.col("n_capitals") > F.col("word_chars"),
        "duplicate_lines": 10 * F.col("n_dup_lines") > 3 * F.greatest("n_text_lines", F.lit(10)),
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 25 * n),
    }
    failed = F.lit(0).cast("long")
    for rule, fails in failures.items():
        failed = failed.bitwiseOR(F.when(fails, F.lit(1 << RULES[rule])).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", failed)


def passes(version: int = LATEST_POLICY) -> Column:
    """Whether a ledger row passes the policy version."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def ablation(rows: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    One aggregation over the distinct failure patterns, which are at most 2^rules.
    """
    mask = F.lit(policy_mask(version)).cast("long")
    patterns = rows.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r]).alias("bit")) for r in POLICIES[version]])
    each = patterns.select("bits", "n", F.explode(rules).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this"),
    )


def quality_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the base and the latest policy."""
    return ledger(table(spark, data_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(LATEST_POLICY).alias("kept"),
        "failed",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the latest policy, with their columns unchanged."""
    return ledger(docs).where(passes()).select("document.*")
