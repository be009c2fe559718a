"""Token ids of texts by a tokenizer file of the ``tokenizers`` library.

Byte-pair encoders never merge across words, so the ids of a text are those of
its words one after another. Words repeat, so each worker keeps the ids of the
words it has met and runs the encoder on new words only.
"""

from __future__ import annotations

import functools
import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker keeps; later ones are encoded anew in each batch.
KEPT_WORDS = 250_000

_SPACE = r"\s\v\pZ\x{1c}-\x{1f}\x{85}"
_LATIN = r"A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}"
#: Where a text can be cut without changing its ids: before a blank that a
#: visible character follows, around a single line end, and between a Latin
#: letter and an ASCII sign. A match is a pair (before the cut, after it).
_LINE_END = rf"([^{_SPACE}])\n([^{_SPACE}])"
_BLANK = rf" ([^{_SPACE}])"
_SIGN = rf"([{_LATIN}])([!-@\[-`{{-~])"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """Encodes an Arrow array of texts, keeping the ids of words between calls."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Tokens such as an end mark, which the encoder finds before it splits a text into words.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Encoders that mark word ends drop white space; the others keep it in the ids.
        self.spaces_count = not getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.kept = kept
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, dict[str, str]]:
        """The words of all texts, where those of each text end, and the added tokens that single characters stand for."""
        # Characters that no text holds mark the cuts and stand for added tokens.
        free = (
            c for c in map(chr, range(1, 0xD800))
            if not c.isspace() and c == c.lower() and not pc.any(pc.match_substring(texts, c)).as_py()
        )
        mark, stands = next(free), {}
        for token in self.added:
            if pc.any(pc.match_substring(texts, token)).as_py():
                stands[sign := next(free)] = token
                texts = pc.replace_substring(texts, token, f"{mark}{sign}{mark}")
        # What is between added tokens is encoded like a text of its own.
        parts = pc.split_pattern(texts, mark) if stands else None
        words = self._cut(parts.flatten() if stands else texts, mark)
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        if stands:
            ends = ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        return words.flatten(), ends, stands

    def _cut(self, texts: pa.Array, mark: str) -> pa.ListArray:
        put = pc.replace_substring_regex
        if self.spaces_count:
            texts = put(texts, _LINE_END, rf"\1{mark}\n{mark}\2".replace(r"\n", "\n"))
            texts = put(texts, _BLANK, rf"{mark} \1")
        else:
            texts = pc.replace_substring(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ", mark)
        return pc.split_pattern(put(texts, _SIGN, rf"\1{mark}\2"), mark)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text; null is empty."""
        words, offsets, stands = self._words(pc.fill_null(texts.cast(pa.string()), ""))
        coded = words.dictionary_encode()
        distinct = [stands.get(word, word) for word in coded.dictionary.to_pylist()] if stands else coded.dictionary.to_pylist()
        at = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        fresh = [distinct[i] for i in new.tolist()]
        encoded = self._encoded(fresh)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        first = len(self.known)
        at[new] = np.arange(first, first + len(new))
        if first + len(new) <= self.kept:
            self.known.update(zip(fresh, range(first, first + len(new))))
            self.ids, self.ends = ids, ends
        elif 2 * len(new) > len(distinct) and first:  # the texts have changed
            self._forget()
        at = at[coded.indices.to_numpy()]
        sizes = ends[at + 1] - ends[at]
        done = np.concatenate([[0], np.cumsum(sizes)])
        out = ids[np.repeat(ends[at] - done[:-1], sizes) + np.arange(done[-1])]
        return out, np.diff(done[offsets])


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordwiseEncoder:
    """The worker's encoder of ``path``, kept from task to task."""
    return WordwiseEncoder(path)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1
