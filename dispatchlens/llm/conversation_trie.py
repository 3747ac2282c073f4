"""Shared beginnings of conversations, as a trie, from fingerprints of their turns.

Many conversations are continued copies: a head of some earlier conversation, then turns of their
own. Such a text is never built. A sequence of turns has a fingerprint, the product (here: XOR)
of one checksum for each turn at its depth. Products are composable: the one of a continued
copy is the product of the head, looked up at its source, times that of the own turns at their
new depths. Equal products at one depth are one node.

Fingerprints alone could be wrong, so they are verified: all members of a node must have the
same parent node and the same last turn, and turns with equal checksums are compared in full.
Only turns that occur more than once are read for that.

Sums over subtrees need no walk down the tree. The nodes whose smallest member is conversation *c*
are the deepest ones on its way, a chain. A subtree is the rest of one chain, and all of
every other chain that passes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.ordered_hash import hash_in_order
from dispatchlens.llm.turns import WORD, checksums, numbered_turns, running
from dispatchlens.operators.storage import cut_lineage, stored

_NODE = ["depth", "product_a", "product_b"]
_PARENT = ["parent_a", "parent_b"]


def _products(turns: DataFrame, depth: Column) -> DataFrame:
    """Fingerprints of each conversation's turns up to this one (``product_*``) and up to the one
    before (``parent_*``), with every turn taken at its ``depth``."""
    cells = turns.withColumns({
        "cell_a": F.xxhash64(depth, "code_a", "code_b"), "cell_b": F.xxhash64("code_b", depth, "code_a", F.lit(1)),
    })
    found = running(
        cells, "conv_id", F.col("number"), [F.col("number")],
        {"product_a": F.col("cell_a"), "product_b": F.col("cell_b")}, F.bit_xor,
    )
    return found.select(
        "*", *[F.col(f"product_{x}").bitwiseXOR(F.col(f"cell_{x}")).alias(f"parent_{x}") for x in "ab"]
    ).drop("cell_a", "cell_b")


def _verify_turns(conversations: DataFrame, turns: DataFrame) -> None:
    """Compare the full role and text of all turns that share their checksums."""
    codes = ["code_a", "code_b"]
    repeated = stored(turns.groupBy(codes).count().where("count > 1").select(codes), "repeated-turns")
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    full = conversations.select(role, text).select(*checksums(F.col("role"), F.col("text")), F.struct("role", "text").alias("turn"))
    ends = full.join(repeated, codes, "left_semi").groupBy(codes).agg(F.min("turn").alias("low"), F.max("turn").alias("high"))
    if ends.where("low != high").limit(1).count():
        raise ValueError("two different turns have the same checksums")


def _members(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per conversation and depth: the node it passes, its parent, and whether it ends there."""
    lengths = turns.groupBy("conv_id").agg(F.max("number").alias("n"))
    plans = cut_lineage(
        forks.join(lengths.withColumnsRenamed({"conv_id": "base_id", "n": "base_n"}), "base_id", "left")
        .join(lengths, "conv_id", "left")
        .select("conv_id", "base_id", "head", F.least("head", F.coalesce("base_n", F.lit(0))).alias("taken"), F.coalesce("n", F.lit(0)).alias("n"))
        .withColumn("length", F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0)))
    )
    longest = plans.groupBy("base_id").agg(F.max("taken").alias("longest")).where("longest > 0")
    heads = cut_lineage(
        _products(
            turns.join(longest.withColumnRenamed("base_id", "conv_id"), "conv_id").where("number <= longest").drop("longest"),
            F.col("number"),
        ).withColumnsRenamed({"conv_id": "base_id", "number": "depth"})
    )
    passed = plans.where("taken > 0").join(heads, "base_id").where("depth <= taken")
    own = turns.join(plans.where("n > head"), "conv_id").where("number > head")
    own = _products(own, F.col("number") - F.col("head") + F.col("taken"))
    before = heads.select("base_id", F.col("depth").alias("taken"), *[F.col(f"product_{x}").alias(f"head_{x}") for x in "ab"])
    shifted = own.join(before, ["base_id", "taken"], "left").select(
        "conv_id", "length", (F.col("number") - F.col("head") + F.col("taken")).alias("depth"), "code_a", "code_b", "words",
        *[
            F.col(f"{part}_{x}").bitwiseXOR(F.coalesce(f"head_{x}", F.lit(0))).alias(f"{part}_{x}")
            for part in ("product", "parent") for x in "ab"
        ],
    )
    rows = passed.select(shifted.columns).unionByName(shifted).withColumn("ends", F.col("depth") == F.col("length"))
    turnless = plans.where("length = 0").select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in (*_NODE, "code_a", "code_b", "words", *_PARENT)], F.lit(True).alias("ends")
    )
    return cut_lineage(rows.drop("length").unionByName(turnless))


def shared_beginnings(conversations: DataFrame, forks: DataFrame) -> DataFrame:
    """The trie of all conversations after forking, one row per node.

    ``forks`` says how each conversation is made: ``conv_id`` takes the first ``head`` turns of
    ``base_id`` as they were (all if it has fewer, none if there is no such conversation), then its
    own turns after its first ``head``. A conversation with ``head`` 0 stays as it is; only those
    listed are in the trie. Turns are ordered by ``turn``, NULL first, then by role and
    text; a NULL role or text is empty. Repeated rows are turns of their own; repeated forks
    count once. ``conv_id`` must have one fork at most.

    A node is named by its smallest member ``conv_id`` and its ``depth``. ``n_convs`` members begin
    with it, ``n_children`` nodes follow it, ``n_leaves`` nodes below it (or itself) have no
    children. ``saved_tokens`` are the words that needn't be stored again in its subtree.
    ``ends_sha256`` hashes the ids of the members that end there. Without forks there is no node.
    """
    forks = forks.select(*[F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "head")]).where("conv_id is not null").distinct()
    turns = cut_lineage(numbered_turns(conversations, "", words=F.regexp_count("text", F.lit(WORD)).cast("long")).drop("turn"))
    _verify_turns(conversations, turns)
    members = _members(turns, forks)

    same = ["code_a", "code_b", *_PARENT]
    nodes = cut_lineage(
        members.where("depth > 0").groupBy(_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
            F.min(F.struct(same)).alias("lowest"), F.max(F.struct(same)).alias("highest"),
        ).select(*_NODE, "conv_id", "n_convs", "words", *[F.col(f"lowest.{c}") for c in _PARENT], (F.col("lowest") != F.col("highest")).alias("mixed"))
    )
    if nodes.where("mixed").limit(1).count():
        raise ValueError("two different beginnings have the same fingerprint")

    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), *[F.col(f"parent_{x}").alias(f"product_{x}") for x in "ab"]).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = nodes.drop("mixed").join(children, _NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaf": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("words"),
    })
    # The rest of the node's own chain, from its deepest node up.
    nodes = cut_lineage(
        running(nodes, "conv_id", -F.col("depth"), [F.col("depth").desc()], {"leaves": F.col("leaf"), "saved_rest": F.col("saved")})
    )
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.sum("leaf").alias("chain_leaves"), F.sum("saved").alias("chain_saved")
    )
    passing = members.join(chains, "conv_id").where("depth < top and depth > 0").groupBy(_NODE).agg(
        F.sum("chain_leaves").alias("more_leaves"), F.sum("chain_saved").alias("more_saved")
    )
    ends = hash_in_order(
        members.where("ends").withColumn("id_text", F.col("conv_id").cast("string")), _NODE, "conv_id", "id_text", ",", "ends_sha256"
    )
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), *[F.col(f"product_{x}").alias(f"parent_{x}") for x in "ab"],
        F.col("conv_id").alias("parent_conv_id"),
    )
    ends = cut_lineage(ends)
    root = forks.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    below = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.coalesce(F.sum("leaf"), F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"),
    )
    turnless = ends.where("depth = 0").agg(F.max("ends_sha256").alias("ends_sha256"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    top = root.crossJoin(below).crossJoin(turnless).withColumns({
        "depth": F.lit(0).cast("long"), "parent_conv_id": F.lit(None).cast("long"),
    })
    first = root.select(F.col("conv_id").alias("root_conv_id"))
    rest = (
        nodes.join(above, ["depth", *_PARENT], "left").join(passing, _NODE, "left").join(ends, _NODE, "left").crossJoin(F.broadcast(first))
        .withColumns({
            "parent_conv_id": F.coalesce("parent_conv_id", "root_conv_id"),
            "n_leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)),
            "saved_tokens": F.col("saved_rest") + F.coalesce("more_saved", F.lit(0)),
        })
    )
    hashed = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return top.select(*columns, hashed).unionByName(rest.select(*columns, hashed))
