"""Token ids by a merge-type SentencePiece vocabulary, and texts back from ids.

A text starts as its characters. An agenda holds all adjacent pairs of symbols
that the vocabulary can join, and the pair with the best score is joined first,
the left one of equals. No piece holds a blank after another character, so a
text falls into words that are encoded one by one, and each worker keeps the
ids of the words it has met.
"""

from __future__ import annotations

import functools
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from flowlens.llm.tables import text_slices
from flowlens.llm.tokens import WordwiseEncoder

#: Stands for a blank in pieces.
BLANK = "▁"
#: Words whose ids a worker keeps; joining symbols takes longer than looking up a word.
KEPT_WORDS = 1_000_000


class PieceEncoder(WordwiseEncoder):
    """Encodes an Arrow array of texts as the sentencepiece library does, without begin and end ids.

    For vocabularies that leave characters as they are, put a blank before a
    text and spell unknown characters in bytes.
    """

    def __init__(self, path: str):
        self.library = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if any(map(model.is_unused, ids)) or not any(map(model.is_byte, ids)):
            raise ValueError(f"{path}: only vocabularies with byte pieces and without unused ones are supported")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        #: Joined first is what comes first in this order.
        self.order = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pairs = {piece[i : i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        if any(b == BLANK != a for a, b in pairs):
            raise ValueError(f"{path}: pieces with a blank after another character are not supported")
        # A text can also be cut between a letter and a sign that no piece holds side by side.
        joined = {b for a, b in pairs if a.isalpha()}
        self.signs = "".join(re.escape(sign) for sign in ".,:!?;" if sign not in joined)
        self.lines_end_words = not any("\n" in pair for pair in pairs)
        self.added, self.kept = [], KEPT_WORDS
        self._forget()

    def _cut(self, texts: pa.Array, mark: str) -> pa.ListArray:
        texts = pc.replace_substring(texts, BLANK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        texts = pc.replace_substring(pc.replace_substring(texts, " ", mark + BLANK), BLANK + mark, BLANK)
        if self.lines_end_words:
            texts = pc.replace_substring(texts, "\n", f"{mark}\n{mark}")
        if self.signs:
            texts = pc.replace_substring_regex(texts, rf"(\pL)([{self.signs}])", rf"\1{mark}\2")
        return pc.split_pattern(texts, mark)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        return list(map(self.word_ids, words))

    def word_ids(self, word: str) -> list[int]:
        """Join the symbols of ``word`` in the order of the agenda."""
        order, symbols, end = self.order.get, list(word), len(word)
        #: The place in the order of each symbol's pair with the next one, None if they can't be joined.
        pairs = [order(word[i : i + 2]) for i in range(end - 1)]
        agenda = [(place, i) for i, place in enumerate(pairs) if place is not None]
        if agenda:
            heapify(agenda)
            pairs.append(None)
            after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            place, left = heappop(agenda)
            if pairs[left] != place:
                continue  # one of the two has been joined since
            right = after[left]
            symbols[left], symbols[right] = joined, _ = symbols[left] + symbols[right], ""
            after[left], pairs[left], pairs[right] = after[right], None, None
            if (right := after[left]) < end:
                before[right] = left
                pairs[left] = place = order(joined + symbols[right])
                if place is not None:
                    heappush(agenda, (place, left))
            if (left := before[left]) >= 0:
                pairs[left] = place = order(symbols[left] + joined)
                if place is not None:
                    heappush(agenda, (place, left))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            found = self.pieces.get(symbol)
            ids += [found] if found is not None else [self.bytes[b] for b in symbol.encode()]
        return ids


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder of ``path``, kept from task to task."""
    return PieceEncoder(path)


def with_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text, and ``decoded``, the text that the library reads from them.

    ``model`` is a vocabulary file of the sentencepiece library. A null text is
    encoded as an empty one and has no ids. Repeated rows and null ids stay as
    they are; other columns are left out.
    """

    def encode(batches):
        for batch in text_slices(batches):
            encoder = piece_encoder(model)
            ids, lengths = encoder.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
            decoded = encoder.library.decode(lists.to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids array<int>, decoded string")


def unlike_library(documents: DataFrame, model: str) -> DataFrame:
    """The rows of ``documents`` whose ids differ from the sentencepiece library's, Arrow batch by Arrow batch.

    Empty for every supported vocabulary; meant for trying a new one.
    """

    def compare(batches):
        for batch in text_slices(batches):
            encoder = piece_encoder(model)
            ids, lengths = encoder.encode(batch.column("text"))
            own = np.split(ids, np.cumsum(lengths)[:-1])
            whole = encoder.library.encode([text or "" for text in batch.column("text").to_pylist()], num_threads=1)
            yield batch.filter(pa.array([a.tolist() != b for a, b in zip(own, whole)], pa.bool_()))

    return documents.mapInArrow(compare, documents.schema)
