"""Score documents by masked pseudo-likelihood: how well the words around each word predict it.

A small network reads two words on each side of a place and predicts the word in between. The
sum of the logarithms of these probabilities over all places scores a document; per word, it
tells fluent text of the corpus from lists, noise and foreign matter.

The vocabulary grows with the corpus, with no fixed number of words: a word belongs to it from
a number of occurrences that rises more slowly than the corpus does. Rarer words share classes,
whose number grows too, and a word's probability is that of its class times its share of it.
Words are the leaves of a Huffman tree, and the network decides at every fork between root and
word. So a word costs a dozen small steps however large the vocabulary is, and the probabilities
of all words add up to one.

Every window of every document takes part in training. Tasks train copies of the network on
their own documents; Spark averages the copies, each vector weighted by how often a copy met it.
So scores can change slightly when a table is divided differently. Repeated rows count repeatedly.

NULL, empty and blank texts have no places and score 0 with 0 words. An empty table gives an
empty result. Texts of any length are read whole, a slice of their windows at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.texts import SPACES, Block, blocks, byte_codes, with_text_columns, words
from dispatchlens.operators.storage import cut_lineage

_CODES = byte_codes(SPACES, fold_case=True)
#: Where the words that predict a place stand.
NEAR = (-2, -1, 1, 2)
#: Numbers in the vector of a word or fork.
WIDTH = 16
#: A corpus of n words has at most this times the cube root of n in its vocabulary.
RICHNESS = 400
#: Windows that are computed at once.
SLICE = 1 << 14


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``, added up within each batch before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [words(block, _CODES).hashes for block in blocks(batch.column(0))]
            word, n = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Symbols that the network knows: words by sorted hash, then classes of rarer words."""

    frequent: np.ndarray
    #: Occurrences of each symbol, and of all words.
    counts: np.ndarray
    n_words: int
    #: For each cell of rare words, the logarithm of the share that each of its words has of their class.
    shares: np.ndarray

    @property
    def edge(self) -> int:
        """The symbol that stands before and after a text."""
        return len(self.counts)

    def symbols(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word, and the logarithm of its probability given that symbol."""
        cell = (hashes & np.uint64(len(self.shares) - 1)).astype(np.int64)
        rare = len(self.frequent) + cell % (len(self.counts) - len(self.frequent))
        if not len(self.frequent):
            return rare, self.shares[cell]
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        known = self.frequent[at] == hashes
        return np.where(known, at, rare), np.where(known, np.float32(0), self.shares[cell])


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Count all words; those frequent enough for the size of the corpus get a symbol of their own."""
    counts = cut_lineage(word_counts(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(2, math.ceil(total ** (2 / 3) / RICHNESS))
    # At most total / least rows.
    top = counts.where(F.col("n") >= least).toArrow()
    hashes = top.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    classes = max(16, len(hashes) // 8)
    cells = 1 << max(12, (8 * len(hashes)).bit_length())
    # One row for each cell at most.
    rare = (
        counts.where(F.col("n") < least).groupBy(F.col("word").bitwiseAND(cells - 1).alias("cell"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("different")).toArrow()
    )
    # Each cell has room for a word that the corpus doesn't hold.
    n, different = np.ones(cells), np.ones(cells)
    n[rare.column("cell").to_numpy()] += rare.column("n").to_numpy()
    different[rare.column("cell").to_numpy()] += rare.column("different").to_numpy()
    class_of = np.arange(cells) % classes
    of_class = np.bincount(class_of, n, classes)
    return Vocabulary(
        hashes[order], np.concatenate([top.column("n").to_numpy()[order], of_class]), total,
        np.log(n / different / of_class[class_of]).astype(np.float32),
    )


@dataclass(frozen=True)
class Tree:
    """Huffman tree over symbols: the forks on the way to each one, and the side to take (1 or -1)."""

    starts: np.ndarray
    sizes: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    #: For each fork, the logarithm of the odds of side 1 in the whole corpus.
    odds: np.ndarray


def huffman(counts: np.ndarray) -> Tree:
    """Frequent symbols get short ways. Needs two symbols or more."""
    n = len(counts)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].tolist()
    weight, parent, side, odds = [], np.zeros(2 * n - 1, np.int64), np.ones(2 * n - 1, np.int8), np.zeros(n - 1)
    leaf = inner = 0
    for fork in range(n - 1):
        pair = []
        for _ in range(2):  # the lighter one of the next leaf and the next fork without a parent
            if leaf < n and (inner >= len(weight) or leaves[leaf] <= weight[inner]):
                pair.append((int(order[leaf]), leaves[leaf]))
                leaf += 1
            else:
                pair.append((n + inner, weight[inner]))
                inner += 1
        (a, a_weight), (b, b_weight) = pair
        parent[a] = parent[b] = n + fork
        side[b] = -1
        odds[fork] = math.log(a_weight / b_weight)
        weight.append(a_weight + b_weight)
    at, forks, sides = np.arange(n), [], []
    while (at < 2 * n - 2).any():
        inside = at < 2 * n - 2
        forks.append(np.where(inside, parent[at] - n, -1))
        sides.append(side[at])
        at = np.where(inside, parent[at], at)
    ways = np.array(forks).T
    used = ways >= 0
    sizes = used.sum(1)
    return Tree(np.cumsum(sizes) - sizes, sizes, ways[used], np.array(sides).T[used].astype(np.float32), odds)


@dataclass(frozen=True)
class Network:
    """All numbers of the network, a row each for symbols, the edge, forks and places.

    The last column is the bias of a fork.
    """

    tree: Tree
    values: np.ndarray

    @property
    def first_fork(self) -> int:
        return len(self.tree.sizes) + 1

    def slope(self, near: np.ndarray, symbol: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logarithm of each symbol's probability between its neighbours.

        To ``learn``, also how the sum of them changes with ``values``, and how often each row was used.
        """
        tree, places = self.tree, self.values[-len(NEAR) :, :WIDTH]
        # Words with the longest ways come first, so those with a next fork are always the first ones.
        order = np.argsort(-tree.sizes[symbol].astype(np.int16), kind="stable")
        near, symbol = near[order], symbol[order]
        vectors = self.values[near, :WIDTH]
        state = np.tanh(np.einsum("npk,pk->nk", vectors, places))
        size, start = tree.sizes[symbol], tree.starts[symbol]
        found, back = np.zeros(len(symbol), np.float32), np.zeros_like(state)
        # What each use of a row adds to its slope: first forks, then neighbours.
        uses = int(size.sum()) + near.size if learn else 0
        row_of, push = np.empty(uses, np.int64), np.empty((WIDTH + 1, uses), np.float32)
        done = 0
        columns = np.ascontiguousarray(state.T)  # sums by row are taken column by column
        for step in range(size[0]):
            n = int(np.searchsorted(-size, -step))
            way = start[:n] + step
            row, side = self.first_fork + tree.forks[way], tree.sides[way]
            fork = np.take(self.values, row, axis=0)
            z = side * (np.einsum("ik,ik->i", state[:n], fork[:, :WIDTH]) + fork[:, WIDTH])
            wrong = np.exp(-np.clip(z, -30, 30))
            found[:n] -= np.log1p(wrong)
            if learn:
                error = side * wrong / (1 + wrong)
                back[:n] += error[:, None] * fork[:, :WIDTH]
                part = slice(done, done + n)
                row_of[part], push[WIDTH, part] = row, error
                np.multiply(columns[:, :n], error, out=push[:WIDTH, part])
                done += n
        in_order = np.empty_like(found)
        in_order[order] = found
        if not learn:
            return in_order, found, found
        back *= 1 - state**2
        columns = np.ascontiguousarray(back.T)
        for place, symbols in zip(places, near.T):
            part = slice(done, done + len(symbols))
            row_of[part], push[WIDTH, part] = symbols, 0
            np.multiply(columns, place[:, None], out=push[:WIDTH, part])
            done += len(symbols)
        count = len(self.values)
        up = np.stack([np.bincount(row_of, column, count) for column in push], axis=1).astype(np.float32)
        up[-len(NEAR) :, :WIDTH] = np.einsum("npk,nk->pk", vectors, back)
        used = np.bincount(row_of, minlength=count)
        used[-len(NEAR) :] = len(symbol)
        return in_order, up, used


def untrained(vocab: Vocabulary, seed: int = 7) -> Network:
    """Predicts every word by its frequency alone."""
    tree = huffman(vocab.counts)
    symbols = len(vocab.counts)
    values = np.zeros((2 * symbols + len(NEAR), WIDTH + 1), np.float32)
    values[: symbols + 1, :WIDTH] = np.random.default_rng(seed).normal(0, 0.3, (symbols + 1, WIDTH))
    values[symbols + 1 : 2 * symbols, WIDTH] = tree.odds
    values[-len(NEAR) :, :WIDTH] = 1
    return Network(tree, values)


def windows_of(block: Block, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the symbols near it, its own, its logarithmic share of that, and its text."""
    found = words(block, _CODES)
    symbol, share = vocab.symbols(found.hashes)
    text_of = found.text_of
    near = np.full((len(symbol), len(NEAR)), vocab.edge)
    for p, shift in enumerate(NEAR):
        to, source = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
        near[to, p] = np.where(text_of[to] == text_of[source], symbol[source], vocab.edge)
    return near, symbol, share, text_of


def train(docs: DataFrame, vocab: Vocabulary, rounds: int = 1, passes: int = 1, rate: float = 0.3) -> Network:
    """Fit the network to all windows of ``docs``, averaging the tasks' copies after each of ``rounds``.

    A task goes over each batch of its documents ``passes`` times. Step sizes fall for each number
    by itself, with the square sum of its slopes.
    """
    network = untrained(vocab)
    columns = [f"c{k}" for k in range(WIDTH + 1)]
    # A task has a hundred words or more for each symbol, so that copies stay small beside the text.
    tasks = max(1, vocab.n_words // (100 * len(vocab.counts)))
    batch_words = min(SLICE, max(512, len(vocab.counts) // 2))
    for _ in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast((vocab, network))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocab, start = sent.value
            own = Network(start.tree, start.values.copy())
            squares, uses = np.full_like(own.values, 1e-2), np.zeros(len(own.values), np.int64)
            for batch in batches:
                for block in blocks(batch.column(0)):
                    near, symbol, _, _ = windows_of(block, vocab)
                    for first in [*range(0, len(symbol), batch_words)] * passes:
                        part = slice(first, first + batch_words)
                        _, up, used = own.slope(near[part], symbol[part], learn=True)
                        squares[...] += up * up
                        own.values[...] += rate * up / np.sqrt(squares)
                        uses += used
            met = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(met), pa.array(uses[met]), *(pa.array(own.values[met, k]) for k in range(WIDTH + 1))],
                names=["row", "uses", *columns],
            )

        copies = docs.select("text").coalesce(tasks).mapInArrow(
            learn, "row long, uses long, " + ", ".join(f"{c} float" for c in columns)
        )
        # One row for each row of the network.
        mean = copies.groupBy("row").agg(
            *[(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).cast("float").alias(c) for c in columns]
        ).toArrow()
        values = network.values.copy()
        values[mean.column("row").to_numpy()] = np.stack([mean.column(c).to_numpy() for c in columns], axis=1)
        network = Network(network.tree, values)
    return network


def score_likelihood(docs: DataFrame, vocab: Vocabulary, network: Network) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (the sum over all words) and ``mean_log_likelihood``."""
    sent = docs.sparkSession.sparkContext.broadcast((vocab, network))

    def compute(block: Block) -> list:
        vocab, network = sent.value
        near, symbol, each, text_of = windows_of(block, vocab)
        for first in range(0, len(symbol), SLICE):
            part = slice(first, first + SLICE)
            each[part] += network.slope(near[part], symbol[part], learn=False)[0]
        n = np.bincount(text_of, minlength=len(block))
        total = np.bincount(text_of, each, minlength=len(block))
        return [n, total, total / np.maximum(n, 1)]

    return with_text_columns(docs, "n_words long, log_likelihood double, mean_log_likelihood double", compute)


def rate_likelihood(docs: DataFrame) -> DataFrame:
    """Train on all documents and score each of them."""
    vocab = vocabulary(docs)
    return score_likelihood(docs, vocab, train(docs, vocab))
