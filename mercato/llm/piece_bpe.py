"""Encode and decode text with a SentencePiece BPE vocabulary, many words at a time.

A word is the text from one run of blanks to the next; no piece reaches from
a letter into the following blank, so words are encoded apart.  All new
words of a slice lie in one flat array of symbols.  In each round every word
looks up the rank of its neighbouring pairs and merges its best one, all
words at once; words without a mergeable pair leave the array.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercato.llm.arrow import lists, small_slices

BLANK = "▁"
CACHED_WORDS = 300_000
CODE_POINTS = 0x110000
NO_RANK = np.int64(1) << 40
LONG_BLANKS = 64


class PieceModel:
    """The merge table and the surfaces of a vocabulary with identity normalisation."""

    words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = self.size = model.get_piece_size()
        reserved = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        pieces = {name: i for i, name in enumerate(names) if not reserved[i]}
        scores = np.array([-model.get_score(i) for i in range(size)])
        ranks = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        self.end_id = model.eos_id()

        # A character is the piece of that name, or a number above all pieces.
        self.of_char = np.arange(CODE_POINTS, dtype=np.int64) + size
        for name, i in pieces.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        symbol = lambda part: int(self.of_char[ord(part)]) if len(part) == 1 else pieces.get(part)
        merges, early = {}, set()
        for name, i in pieces.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    merges[left << 21 | right] = i
                    early |= {x for x in (left, right) if x < size and ranks[i] <= ranks[x] and len(names[x]) > 1}
        keys = np.array(sorted(merges), np.int64)
        self.keys, self.merged = keys, np.array([merges[k] for k in keys.tolist()], np.int64)
        self.ranks = ranks[self.merged]
        # Pieces that can go into one of an equal or better rank.  After such a
        # merge the next best pair may be the new one, so only one is done at a time.
        self.early = np.zeros(size, bool)
        self.early[list(early)] = True

        byte = {int(names[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.of_byte = [byte.get(b, model.unk_id()) for b in range(256)]
        surfaces = [
            bytes([int(names[i][1:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i)
            else " ⁇ ".encode() if model.is_unknown(i)
            else names[i].replace(BLANK, " ").encode()
            for i in range(size)
        ]
        self.flat = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(s) for s in surfaces], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.longest_blank = max((len(n) for n in pieces if not n.strip(BLANK)), default=0)
        self.cache: dict[str, bytes] = {}

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit numbers in bytes."""
        found: list[bytes] = [b""] * len(words)
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, merged = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        new = np.arange(len(symbols))  # whose pair with the right neighbour is not looked up yet
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            right = np.minimum(new + 1, len(symbols) - 1)
            pair = symbols[new] << 21 | symbols[right]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[new] == owner[right]) & (right > new)
            rank[new] = np.where(known, self.ranks[at], NO_RANK)
            merged[new] = self.merged[at]

            best = np.minimum.reduceat(rank, starts)

            done = best == NO_RANK
            if done.any():
                leaving = symbols[np.repeat(done, sizes)]
                flat, ends = leaving.astype("<i4").tobytes(), 4 * np.cumsum(sizes[done])
                leavers = owner[starts[done]].tolist()
                for word, end, size in zip(leavers, ends.tolist(), sizes[done].tolist(), strict=True):
                    found[word] = flat[end - 4 * size : end]
                foreign = np.flatnonzero(leaving >= self.size)
                for at_word in np.unique(np.searchsorted(ends, 4 * foreign, "right")).tolist():
                    begin = int(ends[at_word - 1]) // 4 if at_word else 0
                    found[leavers[at_word]] = self._with_bytes(leaving[begin : int(ends[at_word]) // 4])
            going = np.repeat(~done, sizes)
            chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & going)
            if len(chosen):
                of_word = owner[chosen]
                first = np.r_[True, of_word[1:] != of_word[:-1]]
                # In a row of overlapping pairs every second one merges, from the left.
                fresh = first | np.r_[True, np.diff(chosen) != 1]
                row = np.arange(len(chosen))
                turn = (row - np.maximum.accumulate(np.where(fresh, row, 0))) % 2 == 0
                chosen = chosen[np.where(self.early[merged[chosen]], first, turn)]
                symbols[chosen] = merged[chosen]
                going[chosen + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[chosen] = True
            # The left neighbour of a merged pair may itself be the second half of one.
            before = np.maximum(chosen - 1, 0)
            changed[np.where(going[before], before, np.maximum(before - 1, 0))] = True
            symbols, owner, rank, merged = symbols[going], owner[going], rank[going], merged[going]
            new = np.flatnonzero(changed[going])
        return found

    def _with_bytes(self, symbols: np.ndarray) -> bytes:
        """Ids of a word some of whose characters are no pieces: those become their bytes."""
        ids: list[int] = []
        for symbol in symbols.tolist():
            ids += [symbol] if symbol < self.size else [self.of_byte[b] for b in chr(symbol - self.size).encode()]
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, with the end id, as 32-bit numbers in bytes."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        split = [self.words(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = [word for word in set().union(*split) if word not in self.cache]
        short, heads = [], []
        for word in new:
            # The leftmost blanks merge into the longest blank piece again and again.
            blanks = len(word) - len(word.lstrip(BLANK))
            peeled = max(0, blanks - LONG_BLANKS) // self.longest_blank if self.longest_blank > 1 else 0
            short.append(word[peeled * self.longest_blank :])
            heads.append(peeled)
        whole = self.merge_words([BLANK * self.longest_blank])[0] if any(heads) else b""
        self.cache.update(
            (word, whole * peeled + ids)
            for word, peeled, ids in zip(new, heads, self.merge_words(short), strict=True)
        )
        end = np.array([self.end_id], "<i4").tobytes()
        return [b"".join(map(self.cache.__getitem__, words)) + end for words in split]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts of flat ids, of which ``lengths`` says how many belong to each text."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        where = np.repeat(self.begins[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        surface = self.flat[where].tobytes()
        cuts = np.r_[0, np.r_[0, ends][np.cumsum(lengths)]].tolist()
        return [
            surface[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:], strict=False)
        ]


def _encode(batches: Iterable[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    model = PieceModel(model_file)
    for part in small_slices(batches):
        encoded = model.encode([text or "" for text in part.column(1).to_pylist()])
        ids = np.frombuffer(b"".join(encoded), "<i4")
        yield pa.RecordBatch.from_arrays(
            [part.column(0), lists(pa.array(ids), np.array([len(x) // 4 for x in encoded]))], ["doc_id", "ids"]
        )


def _decode(batches: Iterable[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    model = PieceModel(model_file)
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            rows = part.column(1)
            lengths = np.array(pa.compute.fill_null(pa.compute.list_value_length(rows), 0))
            texts = model.decode(np.asarray(rows.flatten()), lengths)
            yield pa.RecordBatch.from_arrays([part.column(0), rows, pa.array(texts)], ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's piece ids with the end id; a null text is an empty one.

    ``model_file`` is a BPE model with byte fallback and no normalisation,
    readable on every executor.  Returns doc_id and ids, one row per input
    row; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        partial(_encode, model_file=model_file), f"doc_id {kind}, ids array<int>"
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the text that each row's ids stand for, as column decoded; null ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, model_file=model_file), f"doc_id {kind}, ids array<int>, decoded string"
    )
