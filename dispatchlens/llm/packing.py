"""Pack documents into fixed-length training sequences with hardly any padding.

Texts become token ids, each document ends with the end id, and only documents longer than a
sequence are cut. What remains is bin packing, and it needs no documents: pieces of equal
length are interchangeable, so the counts of the lengths (at most one row per length) decide
which lengths go together. A piece then takes its place by its number among the pieces of
its length, one small join for any number of documents.

Gaps are filled exactly wherever that is possible: for each length, longest first, the
lengths that complete a sequence are looked up as one piece, a pair or three pieces, as long
as their counts last. What no such sum completes is placed best fit: in the fullest
sequence that still has room.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tiktoken import Encoding

from dispatchlens.llm.numbering import number_within
from dispatchlens.llm.texts import frugal
from dispatchlens.operators.storage import cut_lineage

_ID_BYTES = 4


#: How byte-level tokenizers of this kind split a text before they join bytes to tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The one token that isn't made of bytes. It takes the id after all others.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=4)
def tokenizer(ranks_file: str) -> Encoding:
    """Byte-level tokenizer of a vocabulary file: a token in base 64 and its id on each line.

    Kept for the life of the process, so that every task in it loads the file once.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: Encoding, text: str) -> list[int]:
    """Ids of a text; ``END_OF_TEXT`` in it is one token."""
    if END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces: all of full capacity but the first, which may be shorter."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (binary, little-endian 32-bit).

    NULL and empty texts have the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(schema).fields[1:]])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(ranks_file)
        for batch in batches:
            rows: list[tuple] = []
            for k, text in enumerate(batch.column("text")):
                ids = array("I", token_ids(encoding, text.as_py() or "")).tobytes() + end
                for piece, (start, length) in enumerate(cut_points(len(ids) // _ID_BYTES, capacity)):
                    own = ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
                    rows.append((k, piece, start, length, zlib.crc32(own), own if with_ids else None))
            if rows:
                place, piece, start, length, crc, own = zip(*rows)
                columns = [
                    batch.column("doc_id").take(pa.array(place)), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns + ([pa.array(own, pa.binary())] if with_ids else []), names=schema.names
                )

    return docs.select("doc_id", "text").mapInArrow(frugal(cut), schema)


def _take(counts: np.ndarray, parts: tuple[int, ...]) -> int:
    """Use up the parts as often as their counts allow."""
    times = min(int(counts[p]) // parts.count(p) for p in set(parts))
    for p in parts:
        counts[p] -= times
    return times


def _completion(counts: np.ndarray, length: int, gap: int) -> tuple[int, ...] | None:
    """The longest available lengths, one to three, that add up to ``gap``."""
    left = counts.copy()
    left[length] -= 1
    there = left > 0
    if there[gap]:
        return (gap,)
    if gap < 2:
        return None

    def pair(total: int, used: np.ndarray) -> tuple[int, int] | None:
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        ok = (used[longer] > 0) & (used[total - longer] > 0) & ((2 * longer != total) | (used[longer] > 1))
        hit = np.flatnonzero(ok)
        return (int(longer[hit[0]]), int(total - longer[hit[0]])) if len(hit) else None

    if found := pair(gap, left):
        return found
    for a in np.flatnonzero(there[1:gap])[::-1] + 1:
        if 3 * a < gap:
            break
        left[a] -= 1
        found = pair(gap - int(a), left)
        left[a] += 1
        if found:
            return (int(a), *found)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and in how many sequences they do.

    ``counts[n]`` is the number of pieces of ``n`` tokens. Each exact sum is used until one of
    its lengths runs out, so the plan has a few thousand entries at most for any counts. Where
    exact sums use up the short pieces that others would have needed, placing all pieces best
    fit can take fewer sequences; then that plan is returned.
    """
    plain = _best_fit([(n, int(counts[n])) for n in range(capacity, 0, -1) if counts[n]], capacity)
    counts = counts.copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    rest: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            if length == capacity:
                parts: tuple[int, ...] | None = (length,)
            else:
                found = _completion(counts, length, capacity - length)
                parts = (length, *found) if found else None
            if parts is None:
                rest.append((length, int(counts[length])))
                counts[length] = 0
            else:
                plan.append((parts, _take(counts, parts)))
    plan += _best_fit(rest, capacity)
    return min(plan, plain, key=lambda p: sum(times for _, times in p))


def _best_fit(rest: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each piece into the fullest sequence with room for it."""
    open_by_gap: dict[int, dict[tuple[int, ...], int]] = {}
    for length, count in rest:
        while count:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                # As many equal pieces as fit stand together: each would choose that place.
                per = min(capacity // length, count)
                parts, times = (length,) * per, count // per
                gap_left = capacity - length * per
            else:
                before, there = open_by_gap[gap].popitem()
                per = min(gap // length, count)
                times = min(there, count // per)
                parts, gap_left = before + (length,) * per, gap - length * per
                if there > times:
                    open_by_gap[gap][before] = there - times
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
            group = open_by_gap.setdefault(gap_left, {})
            group[parts] = group.get(parts, 0) + times
            count -= times * per
    return [(parts, times) for group in open_by_gap.values() for parts, times in group.items()]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add to each piece ``sequence_id`` and ``offset``, its place in the sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity``; read it from a written table or
    checkpoint, as it is used more than once. Sequences have no gaps but at their end.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    used, first, places = np.zeros(capacity + 1, np.int64), 0, []
    for parts, times in plan_sequences(counts, capacity):
        offset = 0
        for length in parts:
            places.append((length, int(used[length]), int(used[length]) + times, first, offset))
            used[length] += times
            offset += length
        first += times
    schema = "length long, __from long, __to long, __sequence long, offset long"
    # A few thousand rows at most: their number depends on the capacity, not on the data.
    plan = F.broadcast(pieces.sparkSession.createDataFrame(places, schema))
    numbered = number_within(pieces, "length", "__number")
    inside = (F.col("__number") >= F.col("__from")) & (F.col("__number") < F.col("__to"))
    return (
        numbered.join(plan.withColumnRenamed("length", "__length"), (F.col("length") == F.col("__length")) & inside)
        .select(
            *pieces.columns,
            (F.col("__sequence") + F.col("__number") - F.col("__from")).alias("sequence_id"),
            "offset",
        )
    )


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack all documents; one row for each piece."""
    return pack(cut_lineage(token_pieces(docs, ranks_file, capacity, end_id)), capacity)
