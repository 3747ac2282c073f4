"""Score the quality of documents by the labels of their nearest labelled neighbours.

Texts become latent-semantic vectors: weighted counts of letter pairs and of repeated words,
projected on the main directions of a labelled sample. The vectors of the sample are
broadcast; every document is compared with all of them, in blocks, by exact cosine products,
and the labels of the nearest ones vote with the weight of their similarity.

The sample has a fixed maximum size, so the broadcast does too (about 1 MB).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.texts import SPACES, Block, byte_codes, mix, with_text_columns, words

_PAIR_TERMS = 1024
#: Letter pairs, then: words equal to the word before, and words said before in the text.
_TERMS = _PAIR_TERMS + 2
_BUCKET = (mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1)) % np.uint64(_PAIR_TERMS)).astype(np.int64)
_WORDS = byte_codes(SPACES, fold_case=False)


def term_counts(block: Block) -> np.ndarray:
    """Counts of the terms in each text of a block."""
    n, data = len(block), block.data.astype(np.int64)
    out = np.zeros((n, _TERMS), np.float32)
    if len(data) > 1:
        text_of = np.repeat(np.arange(n), np.diff(block.bounds))
        inside = text_of[1:] == text_of[:-1]
        pairs = _BUCKET[(data[:-1] << 8) + data[1:]]
        flat = np.bincount((text_of[:-1] * _PAIR_TERMS + pairs)[inside], minlength=n * _PAIR_TERMS)
        out[:, :_PAIR_TERMS] = flat.reshape(n, _PAIR_TERMS)
    found = words(block, _WORDS)
    text_of = found.text_of
    if len(text_of):
        again = (found.hashes[1:] == found.hashes[:-1]) & (text_of[1:] == text_of[:-1])
        out[:, _PAIR_TERMS] = np.bincount(text_of[1:][again], minlength=n)
        different = np.unique(found.hashes ^ mix(text_of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        out[:, _PAIR_TERMS + 1] = found.counts - np.bincount(text_of[different], minlength=n)
    return out


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Shares of the text, damped, times the rarity of the term."""
    length = np.maximum(counts[:, :_PAIR_TERMS].sum(1, keepdims=True), 1)
    return np.sqrt(counts / length) * rarity


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LabelledVectors:
    """What is broadcast: the way to a vector, and the labelled vectors with their labels."""

    rarity: np.ndarray
    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit((_weigh(counts, self.rarity) - self.centre) @ self.projection)

    def score(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Mean label of the nearest vectors, weighted by similarity; 0 for an empty text."""
        if not len(self.labels):
            return np.zeros(len(counts))
        near = self.embed(counts) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(np.float64) ** 4
        score = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.where(counts.sum(1) > 0, np.clip(score, 0, 1), 0.0)


def fit(labelled: DataFrame, label: str, max_labelled: int = 4000, dimensions: int = 48) -> LabelledVectors:
    """Learn the vectors from at most ``max_labelled`` rows with ``text`` and a label 0 or 1."""
    rows = with_text_columns(
        labelled.where(F.col(label).isNotNull()).select("text", F.col(label).cast("double").alias("__label")),
        "__terms binary",
        lambda block: [[x.astype("<u4").tobytes() for x in term_counts(block)]],
    ).select("__label", "__terms").limit(max_labelled).collect()
    labels = np.array([r["__label"] for r in rows], np.float32)
    if not rows:
        none = np.zeros((0, dimensions), np.float32)
        return LabelledVectors(np.ones(_TERMS), np.zeros(_TERMS), np.zeros((_TERMS, dimensions)), none, labels)
    counts = np.frombuffer(b"".join(r["__terms"] for r in rows), "<u4").reshape(-1, _TERMS).astype(np.float32)
    rarity = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    weighted = _weigh(counts, rarity)
    centre = weighted.mean(0)
    _, directions = np.linalg.eigh((weighted - centre).T @ (weighted - centre))
    projection = np.ascontiguousarray(directions[:, ::-1][:, :dimensions], np.float32)
    model = LabelledVectors(rarity, centre, projection, np.empty(0), labels)
    return LabelledVectors(rarity, centre, projection, model.embed(counts).astype(np.float32), labels)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int = 4000) -> DataFrame:
    """``text`` and label of up to ``max_labelled`` labelled documents, drawn by hash of the id.

    The draw is made on the labels alone, so the texts of other documents are not moved.
    """
    drawn = (
        labels.where(F.col(label).isNotNull()).select("doc_id", label)
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", label)


def score_documents(docs: DataFrame, model: LabelledVectors, neighbours: int = 15) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely a document has label 1. NULL texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, "score double", lambda block: [sent.value.score(term_counts(block), neighbours)]
    )
