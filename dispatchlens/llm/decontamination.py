"""Find passages of benchmark items in training documents and remove those documents.

Every benchmark item is cut into windows of ten words. The set of windows is broadcast, and
each document is scanned against it: a document word is *hit* if it lies inside any
occurrence of a window. Benchmarks are small next to a corpus, but nothing relies on it: the
windows are broadcast in parts of a fixed size, one scan for each part.

NULL, empty and word-less texts hit nothing and match nothing; repeated items and repeated
documents are judged alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispatchlens.llm.texts import Block, byte_codes, keeping_columns, rolling, with_text_columns, words

#: Words consist of ASCII letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(x for x in range(0x80) if not (chr(x).isascii() and chr(x).isalnum()))
_CODES = byte_codes(_SEPARATORS, fold_case=True)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HITS = "n_words long, hit_spans array<struct<first:int,last:int>>, hit_items array<string>"


def item_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Each distinct window of the items with the ids of the items it stands in.

    An item with fewer words, but not none, is one window.
    """
    found = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD), F.lit(0)).alias("w"),
    ).where(F.size("w") > 0)
    first = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    cut = F.transform(first, lambda i: F.array_join(F.slice(F.col("w"), i, length), " "))
    return (
        found.select("item", F.explode(cut).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _scanner(windows: list[tuple[str, list[str]]]):
    """Function that finds the given windows in a block of texts."""
    by_length: dict[int, dict[int, list[tuple[bytes, list[str]]]]] = {}
    for text, items in windows:
        raw = text.encode()
        block = Block(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        n = raw.count(b" ") + 1
        key = int(rolling(words(block, _CODES).hashes, n)[0])
        by_length.setdefault(n, {}).setdefault(key, []).append((raw, items))
    known = {n: np.sort(np.fromiter(w, np.uint64, len(w))) for n, w in by_length.items()}

    def scan(block: Block) -> list:
        found = words(block, _CODES)
        text_of = found.text_of
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(block))]
        items: list[set[str]] = [set() for _ in range(len(block))]
        for n, hashes in known.items():
            runs = rolling(found.hashes, n)
            if not len(runs):
                continue
            at = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == runs).tolist():
                text = text_of[i]
                if text_of[i + n - 1] != text:
                    continue
                said = b" ".join(
                    block.data[s:e].tobytes().lower() for s, e in zip(found.starts[i : i + n], found.ends[i : i + n])
                )
                for raw, ids in by_length[n][int(runs[i])]:
                    if raw == said:
                        first = i - int(found.bounds[text])
                        spans[text].append((first, first + n))
                        items[text].update(ids)
        return [found.counts, spans, [sorted(x) for x in items]]

    return scan


def _union(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(last, out[-1]["last"])
        else:
            out.append({"first": first, "last": last})
    return out


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, windows_per_scan: int = 200_000
) -> DataFrame:
    """Add to each document ``n_words``, ``hit_spans`` (ranges of hit word numbers, ``last``
    exclusive, in order and apart) and ``hit_items`` (ids of the items found, sorted as text).

    ``windows_per_scan`` bounds what is broadcast at once, about 200 bytes a window; more
    windows take more scans. Documents stay in place: nothing is shuffled.
    """
    windows = item_windows(benchmark, length)
    parts = max(1, -(-windows.count() // windows_per_scan))
    sc = docs.sparkSession.sparkContext
    out = docs
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        sent = sc.broadcast([(r["window"], r["items"]) for r in rows])
        out = _scan(out, sent, earlier=part > 0)
    return out


def _scan(docs: DataFrame, sent, earlier: bool) -> DataFrame:
    scan = None

    def compute(block: Block) -> list:
        nonlocal scan
        scan = scan or _scanner(sent.value)
        counts, spans, items = scan(block)
        return [counts, [_union(x) for x in spans], items]

    if not earlier:
        return with_text_columns(docs, _HITS, compute)
    before = docs.withColumnsRenamed({"hit_spans": "__spans", "hit_items": "__items"})
    both = F.array_sort(F.concat("__spans", "hit_spans"))
    # Ranges that meet are joined, as within one scan.
    joined = F.aggregate(
        both,
        F.expr("cast(array() as array<struct<first:int,last:int>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["first"] <= F.element_at(done, -1)["last"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["first"].alias("first"),
                        F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return (
        with_text_columns(before, _HITS, compute)
        .withColumn("hit_spans", joined)
        .withColumn("hit_items", F.array_sort(F.array_union("__items", "hit_items")))
        .drop("__spans", "__items")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents in which no window of a benchmark item occurs, with their own columns."""
    return keeping_columns(
        docs, StructType.fromDDL(_HITS).names,
        lambda own: find_benchmark_hits(own, benchmark, length).where(F.size("hit_spans") == 0),
    )
