"""Blocks of whole texts that are worked on together, and the small integers that describe them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(batches: Iterator[pa.RecordBatch], text: int, most: int = 16 << 20
                ) -> Iterator[pa.Table]:
    """The rows of some batches in blocks of about ``most`` bytes of text (column ``text``).

    A block ends after the text that fills it, so memory depends on the longest text alone.
    """
    held, size = [], 0
    for whole in batches:
        for start in range(0, whole.num_rows, 200):
            held.append(whole.slice(start, 200))
            size += pc.sum(pc.binary_length(held[-1].column(text))).as_py() or 0
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
