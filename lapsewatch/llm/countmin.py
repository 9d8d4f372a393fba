"""A count-min sketch of 64-bit hashes, merged over partitions, that tells repeated hashes.

Counters stop at two: the sketch answers "seen at most once" or "maybe
repeated", and never takes a repeated hash for a single one. Its size is
fixed (2 rows of 2^27 counters, 32 MB once merged), whatever the corpus. A
corpus far larger than the sketch only raises the share of single hashes
taken for repeated ones; whoever asks must check those exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lapsewatch.llm.frames import Stages, small_batches

ROW_BITS = 27
BLOCK_BITS = 20
FLUSH = 1 << 21
_BLOCKS = 2 << (ROW_BITS - BLOCK_BITS)
_PART = pa.schema([("block", pa.int32()), ("cells", pa.binary())])


def _cells(h: np.ndarray, row: int) -> np.ndarray:
    """The counter of each hash in row 0 or 1 of the sketch."""
    if row == 0:
        return (h >> np.uint64(64 - ROW_BITS)).astype(np.uint32)
    return (h & np.uint64((1 << ROW_BITS) - 1)).astype(np.uint32) + np.uint32(1 << ROW_BITS)


def _partial(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Non-zero counters of some hashes by block: each cell once, or twice if repeated.

    One row of the sketch follows the other, so that a task holds the cells of one.
    """
    for row in range(2):
        cells = np.concatenate([_cells(h, row) for h in hashes])
        cells.sort()
        new = np.ones(len(cells), bool)
        new[2:] = cells[2:] != cells[:-2]
        cells = cells[new]
        cuts = np.searchsorted(cells, np.arange(_BLOCKS + 1, dtype=np.int64) << BLOCK_BITS)
        blocks = np.flatnonzero(np.diff(cuts))
        packed = []
        for b in blocks:
            # Distances between sorted cells are small numbers, which shuffle compression likes.
            inside = cells[cuts[b]:cuts[b + 1]] & np.uint32((1 << BLOCK_BITS) - 1)
            packed.append(np.diff(inside, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                          .T.tobytes())
        yield pa.record_batch([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary())], schema=_PART)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each block, which come one after another, and keep one bit a counter."""
    block, once, twice = None, None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([block], pa.int32()),
                                pa.array([np.packbits(twice, bitorder="little").tobytes()],
                                         pa.binary())], schema=_PART)

    for batch in batches:
        for b, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if b != block:
                if block is not None:
                    yield done()
                block = b
                once, twice = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
            raw = np.frombuffer(cells.as_buffer(), np.uint8).reshape(3, -1).astype(np.uint32)
            at = np.cumsum(raw[0] | raw[1] << np.uint32(8) | raw[2] << np.uint32(16))
            twice[at[once[at]]] = True
            twice[at[1:][at[1:] == at[:-1]]] = True
            once[at] = True
    if block is not None:
        yield done()


def repeated_hashes(texts: DataFrame,
                    hashes: Callable[[pa.Array], Iterator[np.ndarray]]) -> Broadcast:
    """Sketch the hashes that ``hashes`` yields for the one text column of ``texts``.

    Returns the broadcast bitmap of counters that reached two.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for h in hashes(batch.column(0)):
                held.append(h)
                n += len(h)
                if n >= FLUSH:
                    yield from _partial(held)
                    held, n = [], 0
        if n:
            yield from _partial(held)

    parts = texts.mapInArrow(sketch, "block int, cells binary")
    merged = (parts.repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merge, "block int, cells binary"))
    size = 1 << (BLOCK_BITS - 3)
    bits = np.zeros(_BLOCKS * size, np.uint8)
    # A few megabytes at a time, so that the driver holds the bitmap once; each part is a job of
    # its own, so their number must not follow the number of shuffle partitions.
    stages = Stages()
    with small_batches(texts.sparkSession):
        merged = stages.stage(merged, "sketch")
    for row in merged.coalesce(8).toLocalIterator():
        bits[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["cells"], np.uint8)
    stages.clear()
    return texts.sparkSession.sparkContext.broadcast(bits)


def maybe_repeated(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    """True where a hash may have been seen more than once; never False for one that was."""
    found = np.ones(len(h), bool)
    for row in range(2):
        cell = _cells(h, row)
        found &= (bits[cell >> np.uint32(3)] >> (cell & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
    return found
