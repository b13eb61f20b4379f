"""Quality ledger and line deduplication against plain Python on small rows made up for the tests."""

import hashlib
import re
from collections import Counter

from rxlens.llm import lines, near_duplicates, quality

SCHEMA = "doc_id long, text string, n_words string, document string"
SP = " \t\n\x0b\f\r"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(5)


def expected_quality(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def test_quality_measurements_match_plain_python(spark):
    texts = [
        None, "", "  \n\t ", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "é ü 😀 $$ #\na b\n a b\na b\n\n\n",
        "x y z w v u t s r q " * 3, "a b c d e f a b c d e f g h a b c d e", "## **b** <p>" * 40, "w\x0bv\fu\rt  s",
        " ".join(f"w{i % 700}" for i in range(20000)), "A" * 100000,
    ]
    df = quality.ledger(frame(spark, list(enumerate(texts)) + [(None, "a b"), (3, "one")]))
    cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {(r.id, r.text): tuple(r[c] for c in cols) for r in df.selectExpr("document.doc_id id", "document.text text", *cols).collect()}
    assert len(got) == len(texts) + 1 and df.count() == len(texts) + 2
    for (_, text), values in got.items():
        assert values == expected_quality(text), text and text[:50]


def test_policies_and_ablation_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(1, good), (2, "few words"), (3, "same " * 50), (4, good.upper()), (5, " ".join(f"w{i}$$$" for i in range(30)))]
    led = quality.ledger(frame(spark, rows))
    base = {r.i for r in led.where(quality.passes(1)).selectExpr("document.doc_id i").collect()}
    latest = {r.i for r in led.where(quality.passes(2)).selectExpr("document.doc_id i").collect()}
    assert base == {1, 4, 5} and latest == {1}
    out = {r.rule: (r.failing, r.only_this) for r in quality.ablation(led).collect()}
    assert out["few_words"][0] == 1 and out["capitals"] == (1, 1) and out["symbols"] == (1, 1)
    kept = quality.keep_good_documents(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "n_words", "document"] and [r.doc_id for r in kept.collect()] == [1]


def key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SP))


def expected_lines(rows, least, keep_first):
    holders, first = {}, {}
    for n, (i, text) in enumerate(sorted(set((i, t or "") for i, t in rows))):
        for at, line in enumerate(text.split("\n")):
            if key(line):
                holders.setdefault(key(line), set()).add(n)
                first.setdefault(key(line), (i, at))
    out = {}
    for i, text in rows:
        split = (text or "").split("\n")
        kept = [
            x for at, x in enumerate(split)
            if len(holders.get(key(x), ())) < least or keep_first and first[key(x)] == (i, at)
        ]
        out[i] = (len(split), len(split) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_common_lines_match_plain_python(spark):
    shared = "\n".join(f"passage {i}" for i in range(150))
    rows = [(i, f"Header\nown {i}\n  HEADER \n\nÄ same") for i in range(30)]
    rows += [(100 + i, f"{shared}\nrest {i}") for i in range(3)] + [(200, None), (201, ""), (202, "\n\n"), (203, "ä same"), (204, "Header")]
    for least, keep_first in ((10, False), (2, True), (3, False)):
        out = lines.drop_lines(frame(spark, rows), least, keep_first).selectExpr("document.doc_id i", "n_lines", "n_dropped", "sha2(text, 256) s")
        assert {r.i: (r.n_lines, r.n_dropped, r.s) for r in out.collect()} == expected_lines(rows, least, keep_first)


def test_line_dedup_defined_for_odd_rows(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "a\nc"), (None, "a\nd"), (None, None)]
    out = lines.drop_lines(frame(spark, rows), 3, keep_first=False)
    got = sorted((r.document.doc_id or 0, r.document.text or "", r.text) for r in out.collect())
    assert got == [(0, "", ""), (0, "a\nd", "d"), (1, "a\nb", "b"), (1, "a\nb", "b"), (1, "a\nc", "c")]
    assert lines.drop_lines(frame(spark, [])).count() == 0
    assert lines.without_common_lines(frame(spark, rows), 3).columns == ["doc_id", "text", "n_words", "document"]


def test_a_text_with_many_copies_stays_once_and_whole(spark):
    text = "\n".join(["a chorus that comes back", *(f"verse {i} has words of its own" for i in range(8)), "a chorus that comes back"])
    rows = [(i, text) for i in range(12)] + [(50 + i, f"Header\nown text number {i} with {i * 7} words") for i in range(12)]
    kept = near_duplicates.one_of_each(lines.without_common_lines(frame(spark, rows)))
    found = [r.text for r in kept.collect()]
    assert found.count(text) == 1 and sum("verse" in t for t in found) == 1
    assert sum("Header" in t for t in found) == 1 and sum("own text" in t for t in found) == 12
