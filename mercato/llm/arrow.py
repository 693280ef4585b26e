"""Small steps over Arrow record batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 2_000_000


def small_slices(batches: Iterable[pa.RecordBatch], text_at: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``most`` bytes of text.

    A single longer text comes alone.  Memory in a task then follows the
    longest text, not the session's batch size.
    """
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(text_at)), 0).to_pylist()
        begin, held = 0, 0
        for row, length in enumerate(lengths):
            if held and held + length > most:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += length
        if begin < batch.num_rows:
            yield batch.slice(begin)


def lists(values: pa.Array, lengths) -> pa.ListArray:
    """A list array from flat values and the length of each row's list."""
    offsets = pa.array([0, *lengths.cumsum().tolist()], pa.int32())
    return pa.ListArray.from_arrays(offsets, values)
