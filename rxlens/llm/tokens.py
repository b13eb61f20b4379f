"""Token ids of many texts, for vocabularies whose tokens never cross white space.

Each distinct word is encoded once per task and looked up afterwards.  Words of
ASCII characters and Western European letters are cut here into the vocabulary's
own units (letters, single digits, marks) and given to the tokenizer's model,
which takes a third of the time.  Every other word goes through the full
tokenizer.  Either way the ids are those of the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000  # text encoded at a time
STORED_WORDS = 400_000  # about 70 MB

# Characters of the words that are cut here; "<" begins the special tokens' names.
_PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
# The units that a vocabulary with word ends makes of lower-cased text.
_UNITS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(key, text) columns of consecutive rows that hold about BLOCK_BYTES of text, one row at least."""
    for batch in batches:
        keys, texts = batch.columns
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 100
        total, start = np.cumsum(sizes), 0
        while start < len(texts):
            limit = BLOCK_BYTES + (total[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(total, limit, side="right")))
            yield keys.slice(start, end - start), texts.slice(start, end - start)
            start = end


def running_numbers(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How often each value came before, with ``seen`` as the counts so far, which are brought up to date."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered) + seen[ordered]
    seen += np.bincount(values, minlength=len(seen))
    return numbers


class Encoder:
    """Made anew by each task, so that its store of words is freed with it."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        spec = json.loads(model)
        self.tokenizer = Tokenizer.from_str(model)
        suffix = spec["model"].get("end_of_word_suffix")
        self.apart = bool(spec["model"].get("end_of_word_suffix")) and all("<" in t["content"] for t in spec["added_tokens"])
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.codes: dict[str, bytes] = {"": b""}

    def _full(self, texts: list[str]) -> list[bytes]:
        """Ids as the tokenizer itself gives them."""
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _unit(self, unit: str) -> bytes:
        code = self.codes.get(unit)
        if code is None:
            tokens = self.model.tokenize(unit if unit.isascii() else unit.translate(self.letters))
            code = self.codes[unit] = array("I", [t.id for t in tokens]).tobytes()
        return code

    def _plain(self, word: str) -> bytes:
        word = word.lower()
        return self._unit(word) if word.isalpha() else b"".join(map(self._unit, _UNITS.findall(word)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        texts = [t or "" for t in texts.to_pylist()]
        if not self.apart:
            return self._full(texts)
        if len(self.codes) > STORED_WORDS:
            self.codes = {"": b""}
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        new = set(chain.from_iterable(parts)).difference(self.codes)
        other = []
        for word in new:
            if _PLAIN.fullmatch(word):
                self.codes[word] = self._plain(word)
            else:
                other.append(word)
        self.codes.update(zip(other, self._full(other), strict=True))
        return [b"".join(map(self.codes.__getitem__, words)) for words in parts]
