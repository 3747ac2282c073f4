"""Exact near-duplicate join: documents that share at least 80 % of their five-word shingles.

A document is a point: shingles are hashed into groups, and coordinate *g* is how many of its
shingles fall into group *g*. Two documents can't share more shingles than the sum, over all
groups, of the smaller coordinate. That bound is used twice.

* **Fine groups** (one per shingle) decide where a point is looked for. If two documents are
  similar enough, the shingles left outside a short head of each list can't make up the
  overlap, so the heads have a group in common. Heads take rare groups first, by counts over
  the whole corpus, so passages that many documents share bring few documents together.
* **Coarse groups** (128 coordinates of a byte) make the points of an R-tree. Its boxes keep the largest
  coordinates and the smallest set size below them; pairs of boxes whose summed minima are too
  small are dropped with all that is in them. Long documents fill so few groups evenly, so the
  bound is taken once more on the point itself, which has a coordinate for every eight shingles.
  Surviving pairs are verified on the full sets.

Copies and near copies would meet in quadratic numbers, so groups are condensed first: equal
sets become one point, and every point is verified against one partner, the one it shares most
with. Points already known to be connected are not compared again, which changes no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dispatchlens.llm.texts import SPACES, Block, blocks, byte_codes, frugal, mix, windows, with_text_columns, words
from dispatchlens.operators.graph import connected_components
from dispatchlens.operators.storage import cut_lineage, stored

_CODES = byte_codes(SPACES, fold_case=True)
SHINGLE = 5
COORDINATES = 128
PER_COORDINATE = 8
FULL = 255
#: Two points that meet in several groups are paired in the first that both have among so many.
FIRST = 16
_CELL_BITS, _CHUNKS = 18, 64
_FANOUT = 8
#: Points of one group that are compared in one piece of work; larger groups are split.
LEAF = 4096
CHUNK = 1 << 15


def _sets(block: Block) -> Iterator[np.ndarray]:
    """The set of shingle hashes of each text, sorted."""
    found = windows(words(block, _CODES), SHINGLE, whole_if_shorter=True)
    ends = np.searchsorted(found.text_of, np.arange(len(block) + 1))
    for first, last in zip(ends[:-1], ends[1:]):
        yield np.unique(found.hashes[first:last])


def _by(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def group_counts(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle in each of a fixed number of groups.

    Each task adds up its own documents; only sums of fixed size leave it, and those of all tasks
    are added one by one as they come.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                for shingles in _sets(block):
                    np.add.at(total, _cells(shingles), 1)
        parts = np.split(total, _CHUNKS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["chunk", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_buffer(), np.int64)
                totals[chunk] = totals[chunk] + own if chunk in totals else own.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["chunk", "counts"]
        )

    schema = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(frugal(count), schema).repartition("chunk").mapInArrow(frugal(add), schema).collect()
    if not rows:
        return np.zeros(1 << _CELL_BITS, np.int64)
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["chunk"])])


def _folded(point: np.ndarray, groups: int) -> np.ndarray:
    """The same point with fewer coordinates."""
    return point.reshape(-1, groups).sum(0)


def _points(docs: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Set size, two checksums of the set, its head of rare groups and its coarse point."""
    part, whole = similarity
    counts = group_counts(docs)
    sent = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 30) - 1).astype(np.uint64))

    def compute(block: Block) -> list:
        columns: tuple[list, ...] = ([], [], [], [], [], [])
        for shingles in _sets(block):
            n = len(shingles)
            # By the count of the group, then by hash: one order for all documents.
            order = (sent.value[_cells(shingles)] << np.uint64(34)) | (mix(shingles) >> np.uint64(30))
            head = n - -(-n * part // whole) + 1 if n else 0
            rare = shingles[np.argsort(order)[:head]]
            groups = COORDINATES
            while groups * PER_COORDINATE < n:
                groups *= 2
            point = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
            values = (
                n, int(np.bitwise_xor.reduce(shingles).astype(np.int64)) if n else 0,
                int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)),
                rare.view(np.int64), point.astype("<u4").tobytes(), np.minimum(_folded(point, COORDINATES), FULL).astype("u1").tobytes(),
            )
            for column, value in zip(columns, values):
                column.append(value)
        return list(columns)

    schema = "n_shingles long, set_xor long, set_sum long, head array<long>, point binary, coarse binary"
    return with_text_columns(docs, schema, compute).drop("text")


def tree_join(
    group: np.ndarray, size: np.ndarray, part_of: np.ndarray, points: np.ndarray, part: int, whole: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group, from different parts, that may be similar enough.

    Boxes over eight rows, then over eight boxes and so on, hold the range of groups, the largest
    coordinates and the smallest size; ``points`` are bytes, in which ``FULL`` means so many or
    more. The join walks down from the root, a slice of pairs of boxes at a time and the deepest
    ones first. So memory holds the rows and ``CHUNK`` pairs a level, however many pairs there are.
    """
    order = np.lexsort((size, group))
    levels = [(group[order], group[order], size[order], points[order])]
    while len(levels[-1][0]) > 1:
        first, last, least, most = levels[-1]
        at = np.arange(0, len(first), _FANOUT)
        levels.append((first[at], np.maximum.reduceat(last, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at, axis=0)))
    steps = np.arange(_FANOUT)
    root = np.zeros(min(1, len(order)), np.int64)
    waiting = [(len(levels) - 1, root, root)]
    while waiting:
        depth, left, right = waiting.pop()
        first, last, least, most = levels[depth]
        ok = (left <= right) & (right < len(first))
        left, right = left[ok], right[ok]
        ok = (first[right] <= last[left]) & (first[left] <= last[right])
        if depth == 0:
            ok &= (left < right) & (part_of[order[left]] != part_of[order[right]])
        left, right = left[ok], right[ok]
        common = np.minimum(most[left], most[right])
        # overlap / (a + b - overlap) >= part / whole, solved for the overlap
        enough = common.sum(1, dtype=np.int64) * (part + whole) >= part * (least[left] + least[right])
        ok = enough | (common == FULL).any(1)
        left, right = left[ok], right[ok]
        if depth == 0:
            yield order[left], order[right]
            continue
        for k in range(0, len(left), CHUNK // _FANOUT**2):
            a, b = left[k : k + CHUNK // _FANOUT**2], right[k : k + CHUNK // _FANOUT**2]
            waiting.append((
                depth - 1, (a[:, None] * _FANOUT + np.repeat(steps, _FANOUT)).ravel(), (b[:, None] * _FANOUT + np.tile(steps, _FANOUT)).ravel()
            ))


def _meet_here(home: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether ``home`` is the first group that both points list, or they list none in common."""
    common = ((one[:, :, None] == two[:, None, :]) & (one[:, :, None] != 0)).any(2)
    first = one[np.arange(len(one)), common.argmax(1)]
    return ~common.any(1) | (first == home)


def _candidates(leaves: DataFrame, part: int, whole: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the points that share a ``key``, each pair about once."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def join() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting)
            key, doc, component, size, home = (
                rows.column(c).to_numpy() for c in ("key", "doc", "component", "n_shingles", "home")
            )
            points = np.frombuffer(b"".join(rows.column("coarse").to_pylist()), "u1").reshape(-1, COORDINATES)
            first = rows.column("first").combine_chunks().flatten().to_numpy().reshape(-1, FIRST)
            for i, j in tree_join(key, size, component, points, part, whole):
                here = _meet_here(home[i], first[i], first[j])
                i, j = i[here], j[here]
                if len(i):
                    a, b = np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last key may go on in the next batch, so it waits for it.
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut or (waiting and waiting[-1].column("key")[-1].as_py() != key[0]):
                waiting.append(batch.slice(0, cut))
                yield from join()
                waiting = []
                batch = batch.slice(cut)
            waiting.append(batch)
        if waiting:
            yield from join()

    return leaves.repartition("key").sortWithinPartitions("key").mapInArrow(frugal(search), "a long, b long").distinct()


def _bounded(pairs: DataFrame, points: DataFrame, part: int, whole: int) -> DataFrame:
    """The pairs whose fine points leave room for enough common shingles."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("point_a"), batch.column("point_b")):
                x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (one, two))
                groups = min(len(x), len(y))
                bound = np.minimum(_folded(x, groups), _folded(y, groups)).sum()
                keep.append(bound * (part + whole) >= part * (int(x.sum()) + int(y.sum())))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(points.select(F.col("doc_id").alias("a"), F.col("point").alias("point_a")), "a")
        .join(points.select(F.col("doc_id").alias("b"), F.col("point").alias("point_b")), "b")
        .mapInArrow(frugal(check), "a long, b long")
    )


def _linked(pairs: DataFrame, points: DataFrame, texts: DataFrame, part: int, whole: int) -> DataFrame:
    """The pairs whose full sets are similar enough. Only texts in surviving pairs are read for them."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), "<u8") for v in (one, two))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(whole * both >= part * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = cut_lineage(_bounded(pairs, points, part, whole))
    wanted = stored(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-duplicate-ids")
    sets = cut_lineage(
        with_text_columns(
            texts.join(wanted, "doc_id", "left_semi").distinct(),
            "shingles binary",
            lambda block: [[x.tobytes() for x in _sets(block)]],
        ).drop("text")
    )
    return cut_lineage(
        near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .mapInArrow(frugal(check), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if their Jaccard similarity is at least ``similarity``, a fraction;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A text with fewer than
    five words is one shingle; NULL, empty and blank texts have none and are linked with
    nothing. ``doc_id`` is a bigint; rows without one come back without a component.
    """
    part, whole = similarity
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    points = cut_lineage(_points(texts, similarity).withColumn("row", F.monotonically_increasing_id()))
    content = ["n_shingles", "set_xor", "set_sum"]
    own_id = F.col("doc_id").isNotNull()
    classes = cut_lineage(
        points.where((F.col("n_shingles") > 0) & own_id)
        .groupBy(content).agg(F.min(F.struct("doc_id", "row")).alias("first"))
        .select(*content, F.col("first.doc_id").alias("doc"), F.col("first.row").alias("first_row"))
    )
    # Copies are few next to the points, and only their row numbers need to meet them. A row
    # that comes twice is a copy of itself.
    copies = points.where(own_id).select("row", *content).join(classes, content).where("row != first_row")
    kept = points.where(own_id).join(stored(copies.select("row"), "copies"), "row", "left_anti")
    classes = classes.drop("first_row")

    # Rows of the fine groups that several sets have in their heads.
    heads = kept.select(F.col("doc_id").alias("doc"), F.explode("head").alias("key"))
    low, high = (f("doc").over(_by("key")) for f in (F.min, F.max))
    # Different texts under one id may list a group twice; what follows takes a member to come once.
    shared = cut_lineage(
        heads.select("doc", "key", low.alias("partner"), high.alias("high")).where("partner < high").drop("high").distinct()
    )

    best = (
        shared.where("doc != partner").groupBy("doc", "partner").count()
        .groupBy("doc").agg(F.max(F.struct("count", "partner")).alias("best"))
        .select(F.col("best.partner").alias("a"), F.col("doc").alias("b"))
    )
    links = _linked(best, kept, texts, part, whole)
    components = connected_components(links)

    grouped = shared.join(components.withColumnRenamed("id", "doc"), "doc", "left").select(
        "doc", "key", F.coalesce("component", "doc").alias("component")
    )
    lowest, highest, n = (f("component").over(_by("key")) for f in (F.min, F.max, F.count))
    members = [F.bit_xor(F.xxhash64("doc", F.lit(k))).over(_by("key")).alias(f"members_{k}") for k in (0, 1)]
    same = ["n", "members_0", "members_1"]
    # Of the groups with the same members, one is enough.
    grouped = cut_lineage(
        grouped.select("*", lowest.alias("lowest"), highest.alias("highest"), n.alias("n"), *members)
        .where("lowest < highest").withColumn("leader", F.min("key").over(_by(*same)))
        .where("key = leader").select("doc", "component", "key", "n")
    )
    listed = F.slice(F.sort_array(F.collect_set("key")), 1, FIRST)
    first = grouped.groupBy("doc").agg(
        F.concat(listed, F.array_repeat(F.lit(0).cast("long"), FIRST - F.size(listed))).alias("first")
    )
    split = F.ceil(F.col("n") / LEAF).cast("int")
    own = F.pmod(F.xxhash64("doc"), split).cast("int")
    # A group too large for one piece of work is dealt to blocks, and every two blocks meet.
    meeting = F.transform(
        F.sequence(F.lit(0), split - 1),
        lambda other: F.when(split == 1, F.col("key")).otherwise(
            F.xxhash64("key", F.least(own, other), F.greatest(own, other))
        ),
    )
    leaves = (
        grouped.select("doc", "component", F.col("key").alias("home"), F.explode(meeting).alias("key"))
        .join(first.join(kept.select(F.col("doc_id").alias("doc"), "n_shingles", "coarse"), "doc"), "doc")
    )
    more = _linked(_candidates(leaves, part, whole), kept, texts, part, whole)
    components = connected_components(links.union(more))
    found = classes.join(components.withColumnRenamed("id", "doc"), "doc", "left").select(
        *content, F.coalesce("component", "doc").alias("component_id")
    )
    return points.select("doc_id", *content).join(found, content, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group; columns stay as they are.

    Of rows with the same ``doc_id`` and text one is kept. An id with different texts goes only
    if all of them have a near duplicate with a smaller id.
    """
    ids = near_duplicate_groups(docs, similarity).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("component_id").alias("component"), F.count(F.lit(1)).alias("n")
    )
    # Ids that go or come more than once; all others pass without a shuffle of their texts.
    ids = stored(ids.where("component != doc_id or n > 1"), "near-duplicates")
    once = docs.join(ids, "doc_id", "left_anti")
    repeated = docs.join(ids.where("component = doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).union(repeated.select(docs.columns))
