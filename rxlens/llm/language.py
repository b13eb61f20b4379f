"""Language identification of mixed-language texts with a linear-chain conditional random field.

Each word of a text gets a language.  A word speaks for itself through its
prefixes, suffixes, letter n-grams and whether the lexicon knows it; learned
transitions make neighbours agree unless the words insist.  Forward-backward
gives every word's probability per language, and the text's language is the one
with the largest share of its words.

The model is trained on a bounded sample of labelled texts: about
``SAMPLE_TEXTS`` per language, ``SAMPLE_CHARS`` characters from each.  Snippets of
different languages are strung together, so that the transitions learn where
languages switch.  Predictions read whole texts.

Texts that are null or have no letter are ``und`` with score 0, as are all texts
if there is nothing to learn from.  Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.common import table
from rxlens.llm.shingles import mix

SAMPLE_TEXTS = 600
SAMPLE_CHARS = 1500
SNIPPET_WORDS = 25
SEQUENCE_WORDS = 75
BUCKETS = 1 << 16
PASSES = 3
CACHED_WORDS = 400_000
CELLS = 150_000  # words (with padding) decoded at a time
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]{1,40}")  # a longer run, as in scripts without spaces, is several words


def words(text: str | None) -> list[str]:
    found = _WORD.findall(text.lower()) if text else []
    return found if any(c.isalpha() for w in found for c in w) else []


def features(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words' features, one word after the other, and where each word's begin.

    With its edges marked, a word's letter n-grams of up to four include its
    prefixes and suffixes.  The whole word is its entry in the lexicon.
    """
    marked = [f"^{w}$" for w in vocabulary]
    sizes = np.array([len(m) for m in marked])
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), sizes)
    at = (np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
    names, owners = [np.add.reduceat(mix(codes + (at << np.uint64(32))), np.cumsum(sizes) - sizes)], [np.arange(len(marked))]
    gram = np.zeros(len(codes), np.uint64)
    for size in range(1, 5):
        last = len(codes) - size + 1
        gram = gram[:last] * np.uint64(0x100000001B3) + codes[size - 1 :]
        inside = owner[:last] == owner[size - 1 :]
        names.append(mix(gram[inside] + np.uint64(size)))
        owners.append(owner[:last][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    buckets = (np.concatenate(names)[order] % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(np.concatenate(owners), minlength=len(marked))
    return buckets, np.cumsum(counts) - counts


def marginals(emission: np.ndarray, transition: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward-backward: probabilities (text, word, language) from log scores, texts padded to one length."""
    step = np.exp(transition)
    local = np.exp(emission - emission.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    state = local[:, 0]
    forward[:, 0] = state / state.sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        state = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = state / state.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        state = (local[:, t + 1] * backward[:, t + 1]) @ step.T
        inside = (t + 1 < lengths)[:, None]
        backward[:, t] = np.where(inside, state / state.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True)


def train(samples: list[tuple[str, str]], seed: int = 7) -> dict | None:
    """Fit the field by stochastic gradient ascent on (text, language) samples."""
    languages = sorted({language for _, language in samples})
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    snippets = []
    for text, language in samples:
        own = words(text)
        snippets += [(own[i : i + SNIPPET_WORDS], languages.index(language)) for i in range(0, len(own), SNIPPET_WORDS)]
    weights, transition = np.zeros((BUCKETS, len(languages))), np.zeros((len(languages),) * 2)
    squares, step_squares = np.full_like(weights, 1e-6), np.full_like(transition, 1e-6)
    one = np.eye(len(languages))
    for _ in range(PASSES):
        order = rng.permutation(len(snippets))
        joined, labels = [], []
        for i in order:
            own, label = snippets[i]
            joined += own
            labels += [label] * len(own)
        count = len(joined) // SEQUENCE_WORDS
        if not count:
            joined, labels, count = joined * SEQUENCE_WORDS, labels * SEQUENCE_WORDS, len(joined)
        for low in range(0, count, 32):
            rows = min(32, count - low)
            part = slice(low * SEQUENCE_WORDS, (low + rows) * SEQUENCE_WORDS)
            flat, starts = features(joined[part])
            truth = one[np.array(labels[part])].reshape(rows, SEQUENCE_WORDS, -1)
            scores = np.add.reduceat(weights[flat], starts).reshape(truth.shape)
            chance = marginals(scores, transition, np.full(rows, SEQUENCE_WORDS))
            error = (truth - chance).reshape(-1, len(languages))
            touched, place = np.unique(flat, return_inverse=True)
            rows_of = np.repeat(np.arange(len(error)), np.diff(starts, append=len(flat)))
            g = np.stack([np.bincount(place, error[rows_of, k], len(touched)) for k in range(len(languages))], axis=1)
            squares[touched] += g * g
            weights[touched] += 0.2 * g / np.sqrt(squares[touched])
            # Pairs: those seen less those expected, with the neighbours' probabilities.
            pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - _expected_pairs(scores, transition, chance)
            step_squares += pairs * pairs
            transition += 0.1 * pairs / np.sqrt(step_squares)
    return {"languages": languages, "weights": weights.astype(np.float32), "transition": transition}


def _expected_pairs(emission: np.ndarray, transition: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Expected number of neighbours of each two languages.

    P(i, j) is proportional to a(i) T(i, j) b(j); scaling rows and columns to
    the known word probabilities a few times gives it without the raw messages.
    """
    left, right = chance[:, :-1] + 1e-12, chance[:, 1:] + 1e-12
    joint = np.broadcast_to(np.exp(transition), (*left.shape, left.shape[-1])).copy()
    for _ in range(8):
        joint *= (left / joint.sum(axis=3))[..., None]
        joint *= (right / joint.sum(axis=2))[:, :, None]
    return joint.sum(axis=(0, 1))


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Texts of similar length, few enough to pad."""
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    low = 0
    while low < len(order):
        high = low + 1
        while high < len(order) and (high - low + 1) * lengths[order[high]] <= CELLS:
            high += 1
        yield order[low:high]
        low = high


class Scores:
    """Scores per language of the words met so far, forgotten when there are too many."""

    def __init__(self, model: dict):
        self.weights = model["weights"]
        self.index: dict[str, int] = {}
        self.rows = np.empty((0, self.weights.shape[1]), np.float32)

    def learn(self, texts: list[list[str]]) -> None:
        if len(self.index) > CACHED_WORDS:
            self.index, self.rows = {}, self.rows[:0]
        new = list({word for own in texts for word in own if word not in self.index})
        if new:
            flat, starts = features(new)
            self.index.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.concatenate((self.rows, np.add.reduceat(self.weights[flat], starts)))


def shares(texts: list[str | None], model: dict, scores: Scores) -> np.ndarray:
    """Each text's share of words per language; zeros for a text without words."""
    out = np.zeros((len(texts), len(model["languages"])))
    split = [words(t) for t in texts]
    for group in _groups(np.array([len(w) for w in split])):
        scores.learn([split[i] for i in group])
        lengths = np.array([len(split[i]) for i in group])
        index = np.zeros((len(group), lengths.max()), np.int64)
        for row, i in enumerate(group):
            index[row, : lengths[row]] = [scores.index[w] for w in split[i]]
        chance = marginals(scores.rows[index], model["transition"].astype(np.float32), lengths)
        chance[np.arange(lengths.max()) >= lengths[:, None]] = 0
        out[group] = chance.sum(axis=1, dtype=np.float64) / lengths[:, None]
    return out


def identify(text: Column, model: dict | None) -> Column:
    """Struct (language, score) of each text: the language most of its words are in, and their share."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = Scores(model) if model else None
        for batch in batches:
            found = shares(list(batch), model, scores) if model else np.zeros((len(batch), 1))
            names = np.array(model["languages"] if model else [UNKNOWN], dtype=object)
            best = found.max(axis=1)
            yield pd.DataFrame({"language": np.where(best > 0, names[found.argmax(axis=1)], UNKNOWN), "score": np.minimum(best, 1.0)})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, "language string, score double").asNondeterministic()(text)


def sample(labelled: DataFrame) -> list[tuple[str, str]]:
    """A bounded sample of (text, lang): the same share of every language's texts, chosen by hash, up to SAMPLE_TEXTS on average."""
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, SAMPLE_TEXTS / n))).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = drawn.select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    return sorted((r.text, r.lang) for r in rows)


def identify_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score); a fifth of the documents, by checksum of their id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(sample(docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def identify_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_documents(table(spark, data_dir, "documents"))
