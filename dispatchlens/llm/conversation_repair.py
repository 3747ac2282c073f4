"""Cheapest repair of conversations whose turns are missing, doubled, blank or mislabelled.

A sound conversation is empty, or an optional system turn and then user and assistant in turn,
ending with the assistant. Faulty ones are mended by four edits of a turn: Keep (free), Rerole to
user or assistant (2), Delete (3, and a must for blank and repeated turns) and Insert an empty
turn (2). Keeping a text that breaks off costs 1 more.

Conversations repeat each other's pattern of roles and faults. Each turn is one letter for its role
and fault, and a grammar (Re-Pair: the most frequent neighbours become a new symbol, again and
again) is learned from the patterns of all conversations. Every symbol gets one table, computed from
those of its two parts: for each state before and after it the least cost and the edits, as a rope
of pointers. A conversation then costs a few table lookups, whatever it has in common with others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from dispatchlens.llm.ordered_hash import hash_in_order
from dispatchlens.llm.turns import checksums, numbered_turns
from dispatchlens.operators.storage import cut_lineage

#: States of a repaired conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_FITS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Inserts that complete a conversation.
_TAIL = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
INSERT, REROLE, DELETE, BROKEN_OFF = 2, 2, 3, 1

ROLES, FAULTS = "sua?", ("none", "blank", "duplicate", "truncated")
#: One letter for each role and fault.
LETTERS = "ABCDEFGHIJKLMNOP"
_LEGAL = {"su", "ua", "au"}
#: Rounds of replacement, and new symbols in each. They bound the table that every task gets.
ROUNDS, SYMBOLS = 4, 64
_FIRST_SYMBOL = 0xE000
#: Turns whose letters are put together in one row.
PART = 4096
_SPACES = " \t\n\x0b\f\r"

Rope = str | tuple["Rope", "Rope"]


@dataclass(frozen=True, slots=True)
class Way:
    """Cheapest edits between two states. ``rank`` orders the edits of ways from the same state:
    they differ before any of them ends, so the order holds whatever follows."""

    cost: int
    rank: int
    edits: Rope


Row = tuple[Way | None, ...]


@dataclass(frozen=True, slots=True)
class Symbol:
    """A stretch of turns: ways from each state to each, faults, and what its neighbours need."""

    ways: tuple[Row, ...]
    faults: tuple[int, int, int]
    illegal: int
    first: str
    last: str


def _ranked(found: list[tuple[int, object, Rope] | None]) -> Row:
    ranks = {key: rank for rank, key in enumerate(sorted(w[1] for w in found if w))}
    return tuple(w and Way(w[0], ranks[w[1]], w[2]) for w in found)


def letter_symbol(letter: str) -> Symbol:
    """The table of a single turn."""
    role, fault = divmod(LETTERS.index(letter), len(FAULTS))
    initial, fault = ROLES[role], FAULTS[fault]
    rows = []
    for state in STATES:
        ways: list[tuple[int, str, str] | None] = [None] * len(STATES)

        def offer(end: int, cost: int, edits: str) -> None:
            if ways[end] is None or (cost, edits) < ways[end][:2]:
                ways[end] = (cost, edits, edits)

        at, inserts = state, ""
        for _ in range(3):
            before = INSERT * len(inserts)
            offer(at, before + DELETE, inserts + "D")
            if fault in ("none", "truncated"):
                extra = before + BROKEN_OFF * (fault == "truncated")
                offer(_NEXT[at], extra + REROLE, inserts + "R")
                if (at, initial) in _FITS:
                    offer(_FITS[at, initial], extra, inserts + "K")
            at, inserts = _NEXT[at], inserts + "I"
        rows.append(_ranked(ways))
    return Symbol(tuple(rows), tuple(int(fault == f) for f in FAULTS[1:]), 0, initial, initial)


def _onward(row: Row, symbol: Symbol) -> Row:
    """Ways from one state over what came before, then over ``symbol``."""
    found: list = []
    for end in STATES:
        options = [
            (way.cost + more.cost, (way.rank, more.rank), middle)
            for middle, way in enumerate(row) if way and (more := symbol.ways[middle][end])
        ]
        if options:
            cost, order, middle = min(options)
            found.append((cost, order, (row[middle].edits, symbol.ways[middle][end].edits)))
        else:
            found.append(None)
    return _ranked(found)


def joined(one: Symbol, two: Symbol) -> Symbol:
    return Symbol(
        tuple(_onward(row, two) for row in one.ways), tuple(map(sum, zip(one.faults, two.faults))),
        one.illegal + two.illegal + (one.last + two.first not in _LEGAL), one.first, two.last,
    )


@lru_cache(maxsize=1)
def symbol_tables(rules: tuple[str, ...]) -> dict[str, Symbol]:
    """Tables of all letters and of the symbols that ``rules`` add, each from those of its parts."""
    tables = {letter: letter_symbol(letter) for letter in LETTERS}
    for number, (one, two) in enumerate(rules):
        tables[chr(_FIRST_SYMBOL + number)] = joined(tables[one], tables[two])
    return tables


def shortened(pattern: str, rules: tuple[str, ...]) -> str:
    for number, pair in enumerate(rules):
        pattern = pattern.replace(pair, chr(_FIRST_SYMBOL + number))
    return pattern


def spelled(rope: Rope) -> str:
    """The edits that a rope points to, in order."""
    out, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(out)


def cheapest_repair(symbols: Iterable[str], tables: dict[str, Symbol]) -> tuple[int, str, tuple[int, ...], int]:
    """Cost, edits (the first in ASCII order of equally cheap ones), faults and illegal neighbours."""
    row: Row = (Way(0, 0, ""), None, None, None)
    faults, illegal, last = [0, 0, 0], 0, ""
    for name in symbols:
        symbol = tables[name]
        row = _onward(row, symbol)
        faults = [a + b for a, b in zip(faults, symbol.faults)]
        illegal += symbol.illegal + bool(last and last + symbol.first not in _LEGAL)
        last = symbol.last
    cost, _, end = min((w.cost + INSERT * len(_TAIL[s]), w.rank, s) for s, w in enumerate(row) if w)
    return cost, spelled((row[end].edits, _TAIL[end])), tuple(faults), illegal


def learn_rules(patterns: DataFrame) -> tuple[str, ...]:
    """Pairs of symbols to replace, the most frequent ones of all ``pattern`` rows in each round.

    Each task sends its own counts, at most one for each pair of symbols.
    """
    rules: tuple[str, ...] = ()
    for _ in range(ROUNDS):

        def count(batches: Iterator[pa.RecordBatch], known=rules) -> Iterator[pa.RecordBatch]:
            total: Counter = Counter()
            for batch in batches:
                text = shortened("\n".join(batch.column(0).to_pylist()), known)
                total.update(zip(text, text[1:]))
            pairs = {a + b: n for (a, b), n in total.items() if "\n" not in (a, b)}
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.string()), pa.array(pairs.values(), pa.int64())], names=["pair", "n"])

        best = patterns.select("pattern").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        more = tuple(r.pair for r in best.where("n > 1").orderBy(F.desc("n"), "pair").limit(SYMBOLS).collect())
        if not more:
            break
        rules += more
    return rules


def _by_part(edits: str, patterns: list[str]) -> tuple[list[str], list[str]]:
    """The edits of each part, and for each edit the role that it gives: u, a or - for none.

    Inserts belong to the turn that follows them, or to the last one.
    """
    parts, roles, at, state = [], [], 0, START
    for k, pattern in enumerate(patterns):
        first, turn, given = at, 0, []
        while turn < len(pattern) or (k == len(patterns) - 1 and at < len(edits)):
            edit = edits[at]
            given.append("-")
            if edit in "IR":
                state = _NEXT[state]
                given[-1] = ROLES[state - 1]
            elif edit == "K":
                state = _FITS[state, ROLES[LETTERS.index(pattern[turn]) // len(FAULTS)]]
            turn += edit != "I"
            at += 1
        parts.append(edits[first:at])
        roles.append("".join(given))
    return parts, roles


_REPAIR = StructType([
    *[StructField(n, LongType()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")],
    *[StructField(n, ArrayType(StringType())) for n in ("edits", "roles")],
])


@lru_cache(maxsize=PART)
def _repair_once(short: str, rules: tuple[str, ...]) -> tuple[int, str, tuple[int, ...], int]:
    return cheapest_repair(short, symbol_tables(rules))


def _repairs(rules: tuple[str, ...]) -> Callable[[Column], Column]:
    """A column function: the repair of a conversation, given the patterns of its parts."""

    def repair(conversations: pa.Array) -> pa.Array:
        rows = []
        for value in conversations:
            patterns = value.as_py()
            cost, edits, faults, illegal = _repair_once(shortened("".join(patterns), rules), rules)
            rows.append(dict(zip(_REPAIR.names, (*faults, illegal, cost, *_by_part(edits, patterns)))))
        return pa.array(rows, to_arrow_type(_REPAIR))

    return F.arrow_udf(repair, _REPAIR)


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of the repaired conversation: place, number before (none if inserted), new role."""
    types, names = [pa.int64(), pa.int64(), pa.int64(), pa.string()], ["conv_id", "place", "number", "new_role"]
    for batch in batches:
        for k in range(batch.num_rows):
            conv, part, edits, roles = (c[k].as_py() for c in batch.columns)
            rows, number, inserts = [], part * PART + 1, 0
            for edit, role in zip(edits, roles):
                new = {"u": "user", "a": "assistant", "-": None}[role]
                if edit == "I":
                    rows.append((conv, 3 * number + inserts, None, new))
                    inserts += 1
                    continue
                if edit != "D":
                    rows.append((conv, 3 * number + 2, number, new))
                number, inserts = number + 1, 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _with_letters(turns: DataFrame) -> DataFrame:
    """Add the letter of each turn's role and first fault."""
    codes = ["conv_id", "code_a", "code_b"]
    repeated = turns.groupBy(codes).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    fault = (
        F.when(F.col("ending") == "", 1).when(F.col("number") > F.col("first"), 2)
        .when(~F.col("ending").isin(*".!?"), 3).otherwise(0)
    )
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    letter = F.substring(F.lit(LETTERS), role * len(FAULTS) + fault + 1, F.lit(1))
    return turns.join(repeated.drop("times"), codes, "left").select(*turns.columns, letter.alias("letter"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    The first table has one row per ``conv_id``: ``gaps`` (turn numbers that are missing between the
    lowest and the highest), ``blank``, ``duplicate`` and ``truncated`` turns (each counted under
    its first fault in this order), ``illegal`` neighbours (other than system-user, user-assistant,
    assistant-user, by their initials), ``cost`` and ``audit``, the initials of the cheapest edits;
    of equally cheap ones the first in ASCII order. The second has ``conv_id``, ``place``, ``role``
    and ``text`` in the order of ``place``; conversations of which nothing is left have no rows.

    Turns are taken by ``turn``, NULL first; those of one turn by role, then by text. A NULL role or text is
    one space; roles that begin with none of s, u and a fit nowhere. Repeated rows are
    duplicates. Rows without a ``conv_id`` are left out. No rows, no conversations.
    """
    turns = cut_lineage(_with_letters(cut_lineage(numbered_turns(
        conversations, " ", initial=F.left("role", F.lit(1)),
        ending=F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1)),
    ))))
    part = F.floor((F.col("number") - 1) / PART).cast("long").alias("part")
    letters = F.sort_array(F.collect_list(F.struct("number", "letter")))
    patterns = cut_lineage(turns.groupBy("conv_id", part).agg(F.array_join(letters["letter"], "").alias("pattern")))
    repair = _repairs(learn_rules(patterns))
    parts = patterns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "pattern")))["pattern"].alias("patterns"))
    repaired = cut_lineage(parts.select("conv_id", repair(F.col("patterns")).alias("repair")).select("conv_id", "repair.*"))

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    report = turns.groupBy("conv_id").agg(gaps).join(repaired, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("edits", "").alias("audit")
    )
    edited = cut_lineage(
        repaired.select("conv_id", F.posexplode(F.arrays_zip("edits", "roles")).alias("part", "edit"))
        .select("conv_id", F.col("part").cast("long"), "edit.*")
        .mapInArrow(_edited_turns, "conv_id long, place long, number long, new_role string")
    )
    # A kept turn is the only one of its conversation with its text that stays.
    codes = ["conv_id", "code_a", "code_b"]
    kept = edited.where("number is not null").join(turns.select(*codes, "number"), ["conv_id", "number"]).select(*codes, "place", "new_role")
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    texts = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *filled).select(
        "conv_id", *checksums(F.col("role"), F.col("text")), F.struct("role", "text").alias("turn")
    )
    found = kept.unionByName(texts, allowMissingColumns=True).groupBy(codes).agg(
        *[F.max(c).alias(c) for c in ("place", "new_role", "turn")]
    ).where("place is not null")
    inserted = edited.where("number is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, found.select("conv_id", "place", F.coalesce("new_role", "turn.role").alias("role"), "turn.text").unionByName(inserted)


def repair_report(conversations: DataFrame) -> DataFrame:
    """The first table of :func:`repair_conversations`, and ``repaired_sha256``: the hash of the
    repaired turns as lines ``role:text``."""
    report, turns = repair_conversations(conversations)
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = hash_in_order(lines, ["conv_id"], "place", "line", "\n", "repaired_sha256")
    return report.join(hashes, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )
