"""URL verdicts and WARC round trips on small rows made up for the tests."""

import base64
import hashlib
import re

from rxlens.llm import archives, urls

PAGES = "page_id long, url string, html string, host string, digest string"


def expected_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for _, rule in urls.RULES:
        name, prefix = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + prefix):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_and_links_judge_urls(spark):
    addresses = [
        None, "", "no host", "http://A.Example.NET/en/1", "http://example.net/de/1?x=/en/", "https://net", "http://net/", "http://x.org/fr/a#b",
        "http://x.org/en/a", "http://example.com/de/", "ftp://www.example.com/de?x", "x\ny://É.Org/fr/", "http://notnet.com/a", "a://b://c.net/x",
    ]
    rows = [(i, u, None, "a", "b") for i, u in enumerate(addresses)]
    rows += [(100, "http://farm.com/1", '<a href="http://spam.net/x"> <a href=//spam.net/y>', "", ""), (101, "http://spam.net/1", "<p>", "", "")]
    out = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    verdicts = {rule: verdict for verdict, rule in urls.RULES}
    for i, u, *_ in rows:
        r = out[i]
        assert (r.host, r.path, r.rule) == expected_rule(u)
        if r.rule:
            assert r.verdict == verdicts[r.rule]
    assert out[100].verdict == "block" and out[12].verdict == "allow" and out[0].verdict == "allow"
    assert urls.judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_trust_flows_along_links(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 3), ("b", "a", 1), ("d", "e", 1)], "src string, dst string, n long")
    seeds = spark.createDataFrame([(h, float(h == "a"), float(h == "e")) for h in "abcde"], "host string, trusted double, blocked double")
    got = {r.host: (r.trust, r.distrust) for r in urls.host_scores(seeds, links, 12).collect()}
    share = {"a": {"b": 1.0}, "b": {"c": 0.75, "a": 0.25}, "d": {"e": 1.0}}
    rank, trust = dict.fromkeys("abcde", 1.0), {h: float(h == "a") for h in "abcde"}
    for _ in range(12):
        rank = {h: 1 + 0.85 * sum(rank[s] * out.get(h, 0) for s, out in share.items()) for h in "abcde"}
        trust = {h: (h == "a") + 0.85 * sum(trust[s] * out.get(h, 0) for s, out in share.items()) for h in "abcde"}
    assert all(abs(got[h][0] - trust[h] / rank[h]) < 1e-9 for h in "bcde") and got["a"][0] == 1
    assert got["d"][1] > 0 and got["e"][1] > 0 and got["a"][1] == 0


def test_hosts_that_link_to_a_blocked_one_are_blocked_however_many_they_are(spark):
    rows = [(i, f"http://farm{i}.com/", '<a href="http://spam.net/x">', "", "") for i in range(12)]
    mixed = '<a href="http://spam.net/x">' + "".join(f'<a href="http://site{i}.com/">' for i in range(3))
    rows += [(100, "http://spam.net/", "", "", ""), (101, "http://news.com/", mixed, "", "")]
    verdicts = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert verdicts == {**dict.fromkeys(range(12), "block"), 100: "block", 101: "allow"}


def test_one_trusted_link_does_not_outweigh_where_a_hosts_own_links_lead(spark):
    farm, good = '<a href="http://spam.net/x">', '<a href="http://{}.com/">'
    rows = [(1, "http://spam.net/", "", "", ""), (2, "http://farm.com/", farm, "", ""), (3, "http://forum.com/", farm, "", "")]
    rows += [(10, "http://one.org/fr/", good.format("farm"), "", "")]
    rows += [(20 + i, f"http://many{i}.org/fr/", good.format("forum"), "", "") for i in range(12)]
    verdicts = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert (verdicts[2], verdicts[3], verdicts[10]) == ("block", "allow", "allow")


def test_archives_round_trip(spark, tmp_path):
    tricky = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\n"
    rows = [(1, "http://a/1", "same"), (5, "http://a/5", "same"), (3, None, "same"), (7, "http://b\n/7", tricky), (8, "u", None), (9, "u", ""), (6, "u", "x" * 100000)]
    df = spark.createDataFrame([(*r, "h", "d") for r in rows], PAGES).repartition(3)
    archives.write_archives(df, str(tmp_path / "warc"))
    out = {r.response.record_id.split(":")[2]: r for r in archives.captures(archives.read_archives(spark, str(tmp_path / "warc"))).collect()}
    assert len(out) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", 0))
    for i, url, html in rows:
        payload, r = (html or "").encode(), out[str(i)]
        assert r.response.payload_bytes == len(payload)
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.request.concurrent_to == r.metadata.concurrent_to == r.response.record_id
        if last[html or ""] == i:
            assert r.response.type == "response" and bytes(r.response.payload) == payload
        else:
            assert r.response.type == "revisit" and r.response.refers_to.split(":")[2] == str(last[html or ""])
    archives.write_archives(df, str(tmp_path / "long"), min_payload=5)
    kinds = archives.read_archives(spark, str(tmp_path / "long")).where("type = 'revisit'").count()
    assert kinds == 0
