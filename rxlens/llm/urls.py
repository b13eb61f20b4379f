"""URL filter: written rules first, and for the rest the company a host keeps.

Rules allow or block a host, all its subdomains and the paths below a prefix.
Hosts whose pages are mostly allowed by rules are trusted seeds, hosts whose
pages are mostly blocked are blocked seeds.  Trust flows along links from
trusted seeds (personalised PageRank): whom good hosts link to is good.  A host's
trust is the part of its whole rank that comes from trusted seeds.  Distrust flows
against the links from blocked seeds: who links to bad hosts is bad.  A host's
distrust is the average of those it links to, damped, so it depends on where its
own links lead and not on how many others link there too.  Both lie between 0 and
1, so neither wins by the mere number of links.  A host on which distrust outweighs
trust and exceeds the threshold is blocked.

Links are the absolute links in the pages' html, and those between a host and
its parent domain.  They are counted per pair of hosts in every task before they
are shuffled, so a host with a third of all pages adds one row per task and
linked host.

A url that is null or has no ``://`` has an empty host and path, which no rule
fits, and is allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import lower_ascii, table, written

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

DAMPING = 0.85
ROUNDS = 12
STORE_EVERY = 4
THRESHOLD = 0.5  # of what a blocked seed has by itself
LINK = r"""(?i)\s(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules whose host is this one or a parent domain, longest first."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    matched = hosts.select("host", F.explode(parents).alias("rule_host")).join(rules, "rule_host")
    order = F.struct(
        (-F.length("rule")).alias("length"), (-F.length("rule_host")).alias("host_length"), "rule", "path_prefix", "rule_verdict"
    )
    return matched.groupBy("host").agg(F.sort_array(F.collect_list(order)).alias("rules"))


def _links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """(src, dst, n): number of links between different hosts."""
    linked = F.when(F.col("html").contains("//"), F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    absolute = pages.select(F.col("host").alias("src"), F.explode(linked).alias("dst")).select("src", lower_ascii(F.col("dst")).alias("dst"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+)$", 1)
    up = hosts.select(F.col("host").alias("src"), parent.alias("dst")).join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi")
    both = up.select("src", "dst").unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    across = absolute.unionByName(both).where("src != '' AND dst != '' AND src != dst")
    return across.groupBy("src", "dst").agg(F.count("*").alias("n"))


def _shares(links: DataFrame) -> DataFrame:
    """(src, dst, share): each link's share of its source's links."""
    total = links.groupBy("src").agg(F.sum("n").alias("all"))
    return written(links.join(total, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share")), "host_links")


def _spread(seeds: DataFrame, shares: DataFrame, rounds: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Pass the scores in all columns of ``seeds`` but host from src to dst; ``combine`` joins a seed and what came in."""
    names = [c for c in seeds.columns if c != "host"]
    scores = seeds.select("*", *[F.col(c).alias(f"{c}_now") for c in names])
    for number in range(1, rounds + 1):
        sent = scores.select(F.col("host").alias("src"), *[f"{c}_now" for c in names])
        received = (
            shares.join(sent, "src")
            .groupBy(F.col("dst").alias("host"))
            .agg(*[F.sum(F.col(f"{c}_now") * F.col("share")).alias(f"{c}_in") for c in names])
        )
        now = [combine(F.col(c), DAMPING * F.coalesce(f"{c}_in", F.lit(0.0))).alias(f"{c}_now") for c in names]
        scores = scores.drop(*[f"{c}_now" for c in names]).join(received, "host", "left").select("host", *names, *now)
        if number % STORE_EVERY == 0:
            scores = written(scores, "host_scores")
    return scores.select("host", *[F.col(f"{c}_now").alias(c) for c in names])


def host_scores(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(host, trust, distrust), each from 0 to 1, from (host, trusted, blocked) seed weights; a seed's own weight is 1.

    Trust is the share of a host's PageRank that trusted seeds gave it; distrust is
    the damped chance that following links from a host ends at a blocked seed.
    """
    shares = _shares(links)
    backwards = shares.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "share")
    ranks = _spread(seeds.select("host", "trusted", F.lit(1.0).alias("any")), shares, rounds, lambda seed, received: seed + received)
    distrust = _spread(seeds.select("host", F.col("blocked").alias("distrust")), backwards, rounds, F.greatest)
    both = seeds.select("host", F.col("trusted").alias("seed")).join(ranks, "host").join(distrust, "host")
    return both.select("host", F.greatest("seed", F.col("trusted") / F.col("any")).alias("trust"), "distrust")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page."""
    spark = pages.sparkSession
    split = [(text, text.partition("/")[0], "/" + text.partition("/")[2], verdict) for verdict, text in rules]
    rule_table = spark.createDataFrame(split, "rule string, rule_host string, path_prefix string, rule_verdict string")
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    visits = parsed.select("page_id", "host", "path")
    found = written(_links(parsed, visits.select("host").distinct()), "links")
    own = visits.select("host").distinct()

    fitting = fitting_rules(own, rule_table)
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path_prefix"])), F.lit(0))
    ruled = visits.join(fitting, "host", "left").select("page_id", "host", "path", first.alias("by"))

    def share(verdict: str) -> Column:
        return F.avg(F.coalesce((F.col("by.rule_verdict") == verdict).cast("int"), F.lit(0)))

    stats = ruled.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    others = found.select(F.explode(F.array("src", "dst")).alias("host")).distinct().join(own, "host", "left_anti")
    seeds = stats.select(
        "host", (F.col("allowed") > 0.5).cast("double").alias("trusted"), (F.col("blocked") > 0.5).cast("double").alias("blocked")
    ).unionByName(others.select("host", F.lit(0.0).alias("trusted"), F.lit(0.0).alias("blocked")))
    scores = host_scores(written(seeds, "host_seeds"), found)
    bad = (F.col("distrust") > THRESHOLD) & (F.col("distrust") > F.col("trust"))
    return ruled.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("by.rule").alias("rule"),
        F.coalesce(F.col("by.rule_verdict"), F.when((F.col("host") != "") & bad, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(table(spark, data_dir, "pages"))
