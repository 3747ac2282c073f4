"""SHA-256 of the rows of each key, in order, without gathering a key in one task.

Rows are sorted over the whole cluster, so a key with a third of all rows lies on many
partitions. A key that begins and ends inside one partition is hashed there. Of the others, at
most two a partition, the joined text goes on in pieces to one task, which hashes them one after
another and never holds more than one: SHA-256 itself can't be split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 20
_ROWS = 4096


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(k, _ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    size = 0
    for row in rows:
        waiting.append(row)
        size += len(row[-1] or "") + 100
        if size > PIECE_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def _hash_here(rows: Iterator[tuple], keys: int, separator: str) -> Iterator[tuple]:
    """Key, place, hash and text: the hash of keys that end here, pieces of text of the others."""
    waiting = None
    for number, (key, own) in enumerate(groupby(rows, key=lambda r: r[:keys])):
        if waiting:
            yield waiting
        whole, place, parts, size = number > 0, None, [], 0
        for *_, at, text in own:
            if size > PIECE_CHARS:
                yield *key, place, None, separator.join(parts)
                whole, place, parts, size = False, None, [], 0
            place = at if place is None else place
            parts.append(text)
            size += len(text) + 1
        text = separator.join(parts)
        if waiting := (*key, place, hashlib.sha256(text.encode()).hexdigest(), None) if whole else None:
            last = (*key, place, None, text)
        else:
            yield *key, place, None, text
    if waiting:
        yield last  # it may go on in the next partition


def _hash_pieces(rows: Iterator[tuple], keys: int, separator: str) -> Iterator[tuple]:
    for key, pieces in groupby(rows, key=lambda r: r[:keys]):
        total = hashlib.sha256()
        for number, (*_, done, text) in enumerate(pieces):
            if done is None:
                total.update(((separator if number else "") + text).encode())
        yield *key, done or total.hexdigest()


def hash_in_order(rows: DataFrame, keys: list[str], order: str, text: str, separator: str, out: str) -> DataFrame:
    """``keys`` and ``out``: the lowercase hex SHA-256 of the key's texts, joined by ``separator``
    in ascending ``order``.

    Keys and ``order`` are bigint columns without NULL, ``text`` has none either. Equal places
    of one key have no defined order. No rows, no keys.
    """
    n = len(keys)
    key_types = ", ".join(f"`{k}` long" for k in keys)
    key_fields = [(k, pa.int64()) for k in keys]
    pieces = pa.schema([*key_fields, ("__place", pa.int64()), ("__done", pa.string()), ("__text", pa.string())])
    hashed = pa.schema([*key_fields, (out, pa.string())])
    sorted_rows = rows.select(*keys, F.col(order).alias("__place"), F.col(text).alias("__text"))
    return (
        sorted_rows.repartitionByRange(*keys, "__place").sortWithinPartitions(*keys, "__place")
        .mapInArrow(
            lambda batches: _batches(_hash_here(_rows(batches), n, separator), pieces),
            f"{key_types}, __place long, __done string, __text string",
        )
        .repartition(*keys).sortWithinPartitions(*keys, "__place")
        .mapInArrow(lambda batches: _batches(_hash_pieces(_rows(batches), n, separator), hashed), f"{key_types}, `{out}` string")
    )
