"""Splitting whole texts into words with numpy, a block of many texts at a time.

Words are maximal runs of bytes outside a set of ASCII separators, so a UTF-8
character is never cut.  A-Z are lower-cased; nothing else is changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Words end at a space or one of \t \n \v \f \r.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Words end at every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[0x80:] = False
for first, last in ("09", "AZ", "az"):
    NOT_ALPHANUMERIC[ord(first) : ord(last) + 1] = False

#: Bytes of text that are split at once; bounds the memory of a task.
BLOCK_BYTES = 4 << 20


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of `column` (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of a block of texts: in `joined` each is followed by one space.

    `data` has the texts' own bytes and `stops` the place after each word there.
    """

    joined: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    data: np.ndarray
    stops: np.ndarray

    def array(self) -> pa.Array:
        """The words as an Arrow string array."""
        lengths = self.ends - self.starts
        offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        data = self.joined[self.joined != 32]
        return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Lower-case A-Z and split every text of the block; a null text has no words."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", "")
    offsets = np.frombuffer(ended.buffers()[1], dtype=np.int32)[ended.offset : ended.offset + len(ended) + 1].astype(np.int64)
    data = np.frombuffer(ended.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    apart = separators[data]
    kept = ~apart
    stops = np.flatnonzero(kept[:-1] & apart[1:]) + 1  # the separator after each word
    kept[stops] = True
    lowered = LOWER[data]
    lowered[stops] = 32
    joined = lowered[kept]
    ends = np.flatnonzero(joined == 32)
    starts = np.zeros_like(ends)
    starts[1:] = ends[:-1] + 1
    upto = np.searchsorted(stops, offsets[1:] - offsets[0])
    return Words(joined, starts, ends, np.diff(upto, prepend=0), data, stops)
