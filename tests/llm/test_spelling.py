"""Spelling variants against a brute-force search, on words and texts made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from rxlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def forms_by_brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("frequent", ["none", "some", "all"])
def test_words_one_edit_apart_share_the_key_of_that_place(frequent):
    rng = random.Random(5)
    for _ in range(3000):
        longer = "".join(rng.choice("aab") for _ in range(rng.choice([6, 7, 7, 8, 11, 12, 33, 40, 70])))
        at = rng.randrange(len(longer))
        other = longer[:at] + rng.choice(["", "a", "b", "c"]) + longer[at + 1 :]
        if len(other) < 6 or not one_edit(longer, other):
            continue
        grams = {w[i:j] for w in (longer, other) for i in range(len(w)) for j in range(i + 2, i + 6)}
        known = {g: 1 + len(g) for g in sorted(grams) if frequent == "all" or frequent == "some" and rng.random() < 0.5}
        place = next((i for i in range(len(other)) if longer[i] != other[i]), len(other))
        key = next(k for k, low, high in spelling.index_keys(longer, True, known) if low <= place < high)
        assert key in [k for k, *_ in spelling.index_keys(other, len(other) == len(longer), known)]


def test_forms_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.choice([6, 7, 8, 9, 36])))
        for _ in range(8):
            counts[word] = 5 * rng.choice([1, 1, 2, 5, 25, 130, 700])
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", "a", "b", word[at] * 2]) + word[at + 1 :]
            word = changed if len(changed) >= 6 else word
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_forms(words).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == forms_by_brute_force(counts)


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(8)
    names = ["Straße", "STRASSEN", "naïveté", "Élégant", "élégant", "running", "short", "a×bcdef÷g"]
    rows = [(i, " ".join(rng.choice(names) + rng.choice(["", ",", "7"]) for _ in range(60)), i) for i in range(40)]
    rows += [(7, None, 0), (8, "", 0), (None, "without identifier " * 5, 0), (3, "z" * 20_000, 0)]
    want = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = h % len(word)
            want[word[:at] + word[at + 1 :] if h % 7 == 0 else word] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    found = {r.word: r.n for r in spelling.word_counts(docs, slip_modulus=7).collect()}
    assert found == {w: n for w, n in want.items() if n >= 5 and len(w) >= 6}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.word_counts(docs)).count() == 0
