"""Judge documents by many weak quality rules whose accuracies are learned, not assumed.

Each rule looks at one property of a text and votes good, bad or abstains. No rule decides
alone: expectation-maximisation over the votes of the whole corpus estimates how often each
rule votes which way for good and for bad documents, and the votes of a document then give
the probability that it is good. Documents that fail a few hard limits are out in any case.

The corpus enters the estimate as counts of vote patterns, at most three to the power of the
number of rules, so the estimate costs the same for any number of documents.

NULL and empty texts have no words and fail the hard limits. Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.texts import SPACES, Block, byte_codes, mix, windows, with_text_columns, words
from dispatchlens.operators.storage import cut_lineage

_WORDS = byte_codes(SPACES, fold_case=False)
_LINES = byte_codes(b"\n", fold_case=False)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_LENGTH = 8

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_lettered_words long, n_letters long, n_capitals long, n_exclamations long, n_stops long"
)


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_NO_SPACE = ~_is(SPACES)
_CHAR_START = (np.arange(256) & 0xC0) != 0x80
_CAPITAL = _is(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _CAPITAL | _is(bytes(range(ord("a"), ord("z") + 1))) | (np.arange(256) >= 0xC0)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it among several equal ones, and is it a later one of them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, among = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    among[order[1:]] = same
    among[order[:-1]] |= same
    return among, later


def _statistics(block: Block) -> list[np.ndarray]:
    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[block.bounds[1:]] - total[block.bounds[:-1]]

    n, data = len(block), block.data
    found = words(block, _WORDS)
    in_word = _NO_SPACE[data]

    lines = words(block, _LINES)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    lettered = letters[found.ends] > letters[found.starts]
    has_word = filled[lines.ends] > filled[lines.starts]
    line_text = lines.text_of[has_word]
    _, again = _repeated(lines.hashes[has_word] ^ mix(line_text.astype(np.uint64) + np.uint64(1)))

    runs = windows(found, _REPEAT_LENGTH, whole_if_shorter=False)
    among, _ = _repeated(runs.hashes ^ mix(runs.text_of.astype(np.uint64) + np.uint64(1)))
    cover = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(cover, runs.starts[among], 1)
    np.add.at(cover, runs.starts[among] + _REPEAT_LENGTH, -1)
    covered = np.cumsum(cover)[:-1] > 0

    return [
        found.counts,
        per_text(in_word & _CHAR_START[data]),
        per_text(_is(_SYMBOLS)[data]),
        np.bincount(line_text[again], minlength=n),
        np.bincount(found.text_of[covered], minlength=n),
        np.bincount(line_text, minlength=n),
        np.bincount(found.text_of[lettered], minlength=n),
        per_text(_LETTER[data]),
        per_text(_CAPITAL[data]),
        per_text(data == ord("!")),
        per_text(data == ord(".")),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts the rules look at, from the whole text.

    ``n_words`` words between white space; ``word_chars`` characters in them; ``n_symbols``
    characters ``#*$%&|<>``; ``n_dup_lines`` lines with a word that repeat an earlier line;
    ``n_repeat_words`` words in runs of eight that occur twice or more in the text.
    """
    return with_text_columns(docs, STATISTICS, _statistics)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Name of each rule with its conditions to vote bad and to vote good; else it abstains."""

    def high_is_bad(value: Column, good: float, bad: float) -> tuple[Column, Column]:
        return value >= bad, value <= good

    def low_is_bad(value: Column, bad: float, good: float) -> tuple[Column, Column]:
        return value <= bad, value >= good

    length = _share("word_chars", "n_words")
    return {
        "symbols": high_is_bad(_share("n_symbols", "n_words"), 0.02, 0.1),
        "capitals": high_is_bad(_share("n_capitals", "n_letters"), 0.15, 0.5),
        "exclamations": high_is_bad(_share("n_exclamations", "n_words"), 0.05, 0.3),
        "repeated_words": high_is_bad(_share("n_repeat_words", "n_words"), 0.02, 0.2),
        "repeated_lines": high_is_bad(_share("n_dup_lines", "n_lines"), 0.1, 0.3),
        "lettered_words": low_is_bad(_share("n_lettered_words", "n_words"), 0.8, 0.95),
        "letters": low_is_bad(_share("n_letters", "word_chars"), 0.7, 0.85),
        "sentences": low_is_bad(_share("n_stops", "n_words"), 0.005, 0.02),
        "word_length": ((length < 2.5) | (length > 14), (length >= 3) & (length <= 11)),
    }


def base_failed() -> Column:
    """Hard limits: fewer than 20 words, or over 30 % of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and each rule's chance of each vote.

    ``patterns`` has a row for each distinct pattern of votes (0 bad, 1 abstain, 2 good) and
    ``counts`` how many documents have it. Returns the share and an array
    [class, rule, vote]; class 1 is good. One count is added to each vote, so that a vote
    never seen proves nothing. The start is the majority of the votes, which also settles
    which of the two classes is the good one.
    """
    n_rules = patterns.shape[1]
    one_hot = np.eye(3)[patterns]
    good = np.clip(0.5 + (patterns - 1).sum(1) / (2 * n_rules), 0.01, 0.99)
    share, chance = 0.5, np.full((2, n_rules, 3), 1 / 3)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        seen = np.einsum("cp,prv->crv", weight, one_hot) + 1.0
        new = seen / seen.sum(2, keepdims=True)
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        moved = np.abs(new - chance).max()
        chance = new
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", one_hot, np.log(chance[1] / chance[0]))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if moved < 1e-9:
            break
    return float(share), chance


def rate_quality(docs: DataFrame, key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """Per document: its key, the statistics of its text, ``base_failed``, the probability
    ``p_good`` and ``kept``.

    ``kept`` is false where ``base_failed``, else whether ``p_good`` reaches ``threshold``.
    The accuracies are learned from the documents that pass the hard limits.
    """
    stats = text_statistics(docs.select(key, "text")).drop("text")
    votes = [
        F.when(bad, 0).when(good, 2).otherwise(1).cast("int").alias(f"vote_{name}")
        for name, (bad, good) in rules().items()
    ]
    rated = cut_lineage(stats.select("*", *votes, base_failed().alias("base_failed")))
    names = [f"vote_{name}" for name in rules()]
    rows = rated.where(~F.col("base_failed")).groupBy(names).count().collect()
    if rows:
        table = np.array([tuple(r) for r in rows], np.int64)
        share, chance = fit_votes(table[:, :-1], table[:, -1])
    else:
        share, chance = 0.5, np.full((2, len(names), 3), 1 / 3)
    gains = np.log(chance[1] / chance[0])
    odds = reduce(
        lambda a, b: a + b,
        (F.element_at(F.array(*[F.lit(float(g)) for g in row]), F.col(n) + 1) for n, row in zip(names, gains)),
        F.lit(float(np.log(share / (1 - share)))),
    )
    p_good = 1 / (1 + F.exp(-odds))
    return rated.withColumn("p_good", p_good).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )
