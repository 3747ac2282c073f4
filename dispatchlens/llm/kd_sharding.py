"""Split documents into shards of equal size by a k-d tree over properties of their texts.

A node of the tree is split along the property in which its documents differ most, at the
point that gives both sides their share of the bytes, until each leaf is one shard. So a
shard holds similar documents, and all shards are equally long to read.

The properties are functions of the text, so copies of a text always share a shard. Copies
that together weigh noticeably against a shard are placed as a whole first; the cuts
then balance the rest around them. Only a text whose copies outweigh a shard makes that
shard larger than the others.

The data is never gathered: each cut is found by counting bytes in ever finer histograms,
a fixed number of rows whatever the input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.numbering import number_within
from dispatchlens.operators.storage import cut_lineage

BINS = 4096
#: Copies of one text count as heavy from this share of a shard on.
HEAVY = 0.002
_LEVELS = 1 << 20


@dataclass
class Node:
    """Part of the tree: its shards, where it lies, and the heavy texts it holds."""

    first_shard: int
    shards: int
    heavy: list[tuple[int, int]] = field(default_factory=list)


def _properties(text: Column) -> dict[str, Column]:
    """Coordinates from 0 to 1: length, share of characters beyond ASCII, and line length."""
    size, chars = F.octet_length(text), F.char_length(text)
    lines = F.size(F.split(text, "\n"))
    return {
        "by_size": F.least(F.log2(size + 1.0) / 32, F.lit(1.0)),
        "by_script": F.when(chars > 0, (size - chars) / (3.0 * chars)).otherwise(0.0),
        "by_line": F.least(F.log2(1.0 + chars / lines) / 32, F.lit(1.0)),
    }


def _choose(key: Column, values: list) -> Column:
    """The entry of a short list at the place ``key``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), key + 1)


def _deal_heavy(heavy: list[tuple[int, int]], share: float, room: float) -> tuple[list, list]:
    """Deal texts to two sides, largest first, to the side with more room left for its share."""
    sides: tuple[list, list] = ([], [])
    left = [room * share, room * (1 - share)]
    for key, size in sorted(heavy, key=lambda x: (-x[1], x[0])):
        side = int(left[1] > left[0])
        sides[side].append((key, size))
        left[side] -= size
    return sides


def assign_shards(
    docs: DataFrame, shards: int | None = None, target_bytes: int | None = None
) -> DataFrame:
    """Per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, its gapless place in the shard.

    Give the number of shards or the size they should have. NULL texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    names = list(_properties(text))
    table = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("__text"),
            *[value.alias(name) for name, value in _properties(text).items()],
        )
    )
    total = table.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if shards is None:
        shards = max(1, math.ceil(total / target_bytes))
    # At most shards / HEAVY rows, as each has at least that share of all bytes.
    heavy = (
        table.groupBy("__text").agg(F.sum("size").alias("size"))
        .where(F.col("size") > HEAVY * total / shards).collect()
    )
    heavy = [(r["__text"], r["size"]) for r in heavy]
    kept = table.sparkSession.createDataFrame([(k,) for k, _ in heavy], "__text long")
    light = table.join(F.broadcast(kept), "__text", "left_anti")

    nodes, node_of = [Node(0, shards, heavy)], F.lit(0)
    while any(n.shards > 1 for n in nodes):
        nodes, node_of = _split(light, nodes, node_of, names)
    place = {key: n.first_shard for n in nodes for key, _ in n.heavy}
    placed = table.sparkSession.createDataFrame(list(place.items()), "__text long, __placed int")
    found = table.join(F.broadcast(placed), "__text", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("__placed", node_of).cast("int").alias("shard")
    )
    return number_within(cut_lineage(found), "shard", "slot")


def _split(light: DataFrame, nodes: list[Node], node_of: Column, names: list[str]) -> tuple[list[Node], Column]:
    """Split every node of several shards once. Returns the new nodes and their column."""
    here = light.withColumn("__node", node_of)
    spread = {
        r["__node"]: r
        for r in here.groupBy("__node").agg(
            F.sum("size").alias("size"),
            *[(F.max(n) - F.min(n)).alias(n) for n in names],
        ).collect()
    }
    widest = [max(names, key=lambda n: spread[i][n]) if i in spread else names[0] for i in range(len(nodes))]
    # Documents with the same value are told apart by their hash, so a cut can fall anywhere.
    value = F.array(*names)
    chosen = F.get(value, _choose(F.col("__node"), [names.index(n) for n in widest]))
    tie = F.pmod(F.xxhash64("__text"), F.lit(1 << 32)) / float(1 << 32)
    at = F.floor(chosen * _LEVELS) + tie
    halves, wanted = [], []
    for i, node in enumerate(nodes):
        rest = spread[i]["size"] if i in spread else 0
        share = (node.shards // 2) / node.shards
        whole = rest + sum(size for _, size in node.heavy)
        sides = _deal_heavy(node.heavy, share, whole)
        halves.append(sides)
        wanted.append(min(max(share * whole - sum(s for _, s in sides[0]), 0), rest))
    cuts = _cuts(here.select("__node", "size", at.alias("__at")), wanted, [n.shards > 1 for n in nodes])

    new, first, second = [], [], []
    for node, (left, right) in zip(nodes, halves):
        first.append(len(new))
        second.append(len(new) + (node.shards > 1))
        if node.shards == 1:
            new.append(node)
        else:
            half = node.shards // 2
            new += [Node(node.first_shard, half, left), Node(node.first_shard + half, node.shards - half, right)]
    # The column is rebuilt from the table's own columns, so it applies to every row of it.
    chosen = F.get(value, _choose(node_of, [names.index(n) for n in widest]))
    beyond = F.floor(chosen * _LEVELS) + tie >= _choose(node_of, cuts)
    return new, F.when(beyond, _choose(node_of, second)).otherwise(_choose(node_of, first))


def _cuts(rows: DataFrame, wanted: list[float], split: list[bool]) -> list[float]:
    """For each node the point below which lie ``wanted`` bytes, by refined histograms."""
    low, width, below = [0.0] * len(wanted), [float(2 * _LEVELS)] * len(wanted), [0.0] * len(wanted)
    open_nodes = {i for i, s in enumerate(split) if s}
    while open_nodes:
        start, wide = _choose(F.col("__node"), low), _choose(F.col("__node"), width)
        counts: dict[int, dict[int, int]] = {}
        inside = (F.col("__at") >= start) & (F.col("__at") < start + wide) & F.col("__node").isin(*open_nodes)
        bins = rows.where(inside).groupBy(
            "__node", F.floor((F.col("__at") - start) / wide * BINS).cast("int").alias("bin")
        ).agg(F.sum("size").alias("size"), F.count_distinct("__at").alias("n"))
        sizes: dict[tuple[int, int], int] = {}
        for r in bins.collect():
            counts.setdefault(r["__node"], {})[r["bin"]] = r["size"]
            sizes[r["__node"], r["bin"]] = r["n"]
        for i in list(open_nodes):
            step = width[i] / BINS
            for b, size in sorted(counts.get(i, {}).items()):
                if below[i] + size > wanted[i]:
                    low[i] += b * step
                    width[i] = step
                    if sizes[i, b] == 1 or step < 1e-9:
                        # One text is left in the bin: it goes to the side that it fits better.
                        if wanted[i] - below[i] > size / 2:
                            low[i] += step
                        open_nodes.discard(i)
                    break
                below[i] += size
            else:
                low[i] += width[i]
                open_nodes.discard(i)
    return low
