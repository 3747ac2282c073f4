"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

Spark hands a column of texts to Python as Arrow data: all texts in one buffer. Splitting
and hashing that buffer whole costs a few nanoseconds a byte, where a loop over words
would cost fifty times as much. Working memory is about 50 bytes per byte of a block, and
a block is a few megabytes or one text, whichever is more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_NEXT_WORD = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def byte_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A hash code for each byte value; 0 for bytes that separate words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: White space of ASCII; every other character is part of a word.
SPACES = bytes([*range(0x09, 0x0E), 0x20])


@dataclass(frozen=True)
class Block:
    """Consecutive texts in one buffer. ``bounds`` has one more entry than there are texts."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow column, NULL read as empty, in blocks of bounded size."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield Block(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@dataclass(frozen=True)
class Words:
    """Words of a block: hash, byte range, and for each text the number of its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    ones = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([ones, np.full(size, x)])) for x in (_MULTIPLIER, inverse))


def _weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; one table serves all blocks but those of a longer text."""
    return _powers(max(BLOCK_BYTES + 1, 1 << size.bit_length()))


def words(block: Block, codes: np.ndarray) -> Words:
    letters = codes[block.data]
    inside = letters != 0
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.bounds] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, np.zeros(len(block) + 1, np.int64))
    # Letters are weighted by their place in the block; dividing by the weight of the first
    # one makes a word's sum the same wherever it stands.
    weights, inverses = _weights(len(letters) + 1)
    letters *= weights[: len(letters)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters)])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, block.bounds))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, made from runs of half the length."""
    factor, out, have, run, size = int(_NEXT_WORD), None, 0, hashes, 1
    while True:
        if length & size:
            if out is None:
                out = run
            else:
                shift = np.uint64(pow(int(_NEXT_WORD), have, 1 << 64))
                out = out[: max(0, len(run) - have)] + run[have : have + len(out)] * shift
            have += size
        size *= 2
        if size > length:
            return out[: max(0, len(hashes) - length + 1)]
        half = size // 2
        run = run[: max(0, len(run) - half)] + run[half:] * np.uint64(factor)
        factor = factor * factor % (1 << 64)


@dataclass(frozen=True)
class Windows:
    """Runs of words: hash, text number and number of the first word in the block."""

    hashes: np.ndarray
    text_of: np.ndarray
    starts: np.ndarray


def windows(found: Words, length: int, whole_if_shorter: bool) -> Windows:
    """Every run of ``length`` words inside one text.

    With ``whole_if_shorter``, a text of fewer words (but not none) gives one run of all.
    """
    text_of, last = found.text_of, found.bounds[1:]
    runs = rolling(found.hashes, length)
    starts = np.flatnonzero(np.arange(len(runs)) + length <= last[text_of[: len(runs)]])
    hashes = runs[starts]
    if whole_if_shorter:
        short = np.flatnonzero((found.counts > 0) & (found.counts < length))
        total = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            there = found.counts[short] > k
            total[there] += found.hashes[found.bounds[short[there]] + k] * np.uint64(pow(int(_NEXT_WORD), k, 1 << 64))
        starts = np.concatenate([starts, found.bounds[short]])
        hashes = np.concatenate([hashes, total])
        order = np.argsort(starts, kind="stable")
        starts, hashes = starts[order], hashes[order]
    return Windows(mix(hashes), text_of[starts], starts)


def frugal(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``step``, for ``mapInArrow``, with its unused memory handed back at the end of each task.

    Spark keeps Python workers for later tasks. Both Arrow and the system's allocator would hold on
    to what a finished task has freed, beside all that the next job of a chain needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def with_text_columns(
    docs: DataFrame, schema: str, compute: Callable[[Block], list], text: str = "text"
) -> DataFrame:
    """Add the columns of ``schema``, computed from the column ``text`` block by block.

    ``compute`` returns one array per new column, with a value for each text of the block.
    Columns of ``docs`` with the same names are replaced; all others pass through.
    """
    added = StructType.fromDDL(schema)
    kept = [f for f in docs.schema.fields if f.name not in added.names]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        for batch in batches:
            parts = [compute(block) for block in blocks(batch.column(text))]
            new = [
                pa.chunked_array([pa.array(part[i], t.type) for part in parts], t.type).combine_chunks()
                for i, t in enumerate(types)
            ]
            new = [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in new]
            old = [f.name for f in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in old] + new, names=old + added.names
            )

    return docs.mapInArrow(frugal(add), StructType(kept + added.fields))


def keeping_columns(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which adds the columns ``added``, and return the columns of ``docs`` alone.

    Columns of ``docs`` with those names are set aside meanwhile, so they come back unchanged.
    """
    aside = {name: f"__own_{name}" for name in added if name in docs.columns}
    done = step(docs.withColumnsRenamed(aside)).drop(*added)
    return done.withColumnsRenamed({own: name for name, own in aside.items()}).select(docs.columns)
