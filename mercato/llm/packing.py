"""Pack tokenised documents into training sequences of equal capacity and similar cost.

Each task tokenises the documents it reads and packs them where they are; no
text is shuffled.  A document's full-length pieces become sequences of their
own.  The remainders wait in a pool; for each filled pool, the pieces are
taken by falling cost (a linear part for the dense layers and a quadratic
part for attention) and each goes to the sequence of lowest cost that still
has room for it.  What fits nowhere whole is cut to fill the remaining room,
so a pool leaves less than one sequence of padding.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mercato.llm.arrow import small_slices

CAPACITY = 1024
POOL = 2_048
LINEAR_COST = 1.0
QUADRATIC_COST = 1 / 2_048
END_ID = 0
CACHED_WORDS = 300_000

# Stands for one id of its own, the first one after the ranks, wherever a text holds it.
ADDED_TOKEN = "<|endoftext|>"

# The public split pattern of this family of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit bytes, of text cut before white space.

    A token never reaches from a word into the white space after it, so words
    with the white space before them can be encoded apart and remembered.
    Texts with white space other than blanks and line feeds are encoded
    whole, because such a run may be one token.
    """

    words = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
    other_space = re.compile(r"[^\S \n]|[\x1c-\x1f\x85]").search

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.added = np.array([len(ranks)], "<u4").tobytes()
        self._encode, self._encode_letters = encoding.encode_ordinary, encoding._encode_single_piece

    def __missing__(self, word: str) -> bytes:
        letters = word.removeprefix(" ").isalpha()  # then the split pattern takes it as it is
        ids = self[word] = array("I", (self._encode_letters if letters else self._encode)(word)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        if ADDED_TOKEN in text:
            return self.added.join(map(self.ids, text.split(ADDED_TOKEN)))
        if len(self) > CACHED_WORDS:
            self.clear()
        if self.other_space(text):
            return np.array(self._encode(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, self.words(text)))


def fill_sequences(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces: (piece, start in it, length, sequence, offset there), all tokens once."""
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    placed, left = [], []

    def put(piece: int, start: int, length: int, sequence: int) -> None:
        placed.append((piece, start, length, sequence, capacity - int(room[sequence])))
        room[sequence] -= length
        cost[sequence] += LINEAR_COST * length + QUADRATIC_COST * length * length

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        sequence = int(np.where(room >= length, cost, np.inf).argmin())
        if room[sequence] >= length:
            put(piece, 0, length, sequence)
        else:
            left.append(piece)
    for piece in left:
        start, length = 0, int(lengths[piece])
        while start < length:
            sequence = int(room.argmax())
            part = min(length - start, int(room[sequence]))
            put(piece, start, part, sequence)
            start += part
    return placed


def _pack(batches: Iterable[pa.RecordBatch], ranks_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = WordEncoder(ranks_file), np.array([END_ID], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 40
    names = [field.split()[0] for field in PACKED.split(", ")]
    pool: list[tuple] = []

    def emptied() -> list[tuple]:
        nonlocal sequence
        lengths = np.array([len(ids) // 4 for _, _, _, ids in pool], np.int64)
        rows = [
            (doc, first + start, length, total, sequence + at, offset, ids[4 * start : 4 * (start + length)])
            for piece, start, length, at, offset in fill_sequences(lengths, capacity)
            for doc, first, total, ids in [pool[piece]]
        ]
        sequence += -(-int(lengths.sum()) // capacity)
        pool.clear()
        return rows

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
        )

    for part in small_slices(batches):
        rows = []
        for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            ids = encoder.ids(text or "") + end
            total = len(ids) // 4
            whole = total - total % capacity
            for start in range(0, whole, capacity):
                rows.append((doc, start, capacity, total, sequence, 0, ids[4 * start : 4 * (start + capacity)]))
                sequence += 1
            if whole < total:
                pool.append((doc, whole, total, ids[4 * whole :]))
            if len(pool) >= POOL:
                rows += emptied()
        if rows:
            yield batch(rows)
    if pool:
        yield batch(emptied())


def pack(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise and pack all documents; one row per piece, with its token ids.

    ``ranks_file`` holds a byte-level vocabulary as ranks and must be readable
    on every executor.  Each document ends with id 0.  Null and empty texts
    are that id alone.  Pieces say where they lie in their document (start,
    length, doc_tokens) and in their sequence (sequence_id, offset); ids are
    little-endian 32-bit numbers.  Repeated rows are packed as often as they
    occur.  Other columns of the input are not read.
    """
    return docs.select(id_col, text_col).mapInArrow(
        partial(_pack, ranks_file=ranks_file, capacity=capacity), PACKED
    )
