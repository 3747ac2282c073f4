"""Shared beginnings and repair of conversations against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby, product

import pytest

from dispatchlens.llm import conversation_repair as repair
from dispatchlens.llm import ordered_hash, turns
from dispatchlens.llm.conversation_trie import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string"


def _conversations(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [
        (c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
         rng.choice(["Yes.", "No? ", "a b c", " \n", "", None, "Go on!"]))
        for c in range(n) for _ in range(rng.randrange(7))
    ]
    return [*rows, *rows[:9], (None, 1, "user", "nobody's")]


def _by_id(rows: list[tuple], missing: str) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, missing if role is None else role, missing if text is None else text))
    return {c: sorted(own) for c, own in found.items()}


def _trie(own: dict[int, list[tuple]], forks: list[tuple]) -> set[tuple]:
    full = {c: tuple(t[2:] for t in [*own.get(b, [])[:h], *own.get(c, [])[h:]]) for c, b, h in forks}
    members, children = defaultdict(list), defaultdict(set)
    for c, way in full.items():
        for d in range(len(way) + 1):
            members[way[:d]].append(c)
            if d:
                children[way[: d - 1]].add(way[:d])
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if full[c] == node)
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("turns_in_a_range", [2, 4096])
def test_shared_beginnings_match_brute_force(spark, monkeypatch, turns_in_a_range):
    monkeypatch.setattr(turns, "RANGE", turns_in_a_range)
    rows, rng = _conversations(4, 60), random.Random(5)
    forks = [(c, rng.choice([c, 3, 5, 7, 999]), rng.randrange(4)) for c in range(60)]
    table = spark.createDataFrame(forks, "conv_id long, base_id long, head long")
    found = shared_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(3), table.union(table)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _trie(_by_id(rows, ""), forks)


def test_no_conversations_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    forks = spark.createDataFrame([(7, 3, 2)], "conv_id long, base_id long, head long")
    assert shared_beginnings(none, forks.where("false")).count() == 0
    # A conversation without turns is a member of the root alone.
    empty = hashlib.sha256(b"7").hexdigest()
    assert [tuple(r) for r in shared_beginnings(none, forks).collect()] == [(7, 0, None, 1, 0, 1, 0, empty)]


def _faults(own: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, _, role, text in own:
        shown = text.strip(" \t\n\v\f\r")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(own: list[tuple], faults: list[str]) -> tuple[int, str, list[str]]:
    """Tries every edit of every turn, with up to two inserts before each."""
    options = [(0, "", "", [])]
    for (_, _, role, text), fault in zip([*own, (0, 0, "", "")], [*faults, "end"]):
        grown = []
        for (cost, audit, roles, lines), inserts in product(options, range(3)):
            for _ in range(inserts):
                new = "a" if roles[-1:] == "u" else "u"
                cost, audit, roles, lines = cost + 2, audit + "I", roles + new, [*lines, {"u": "user:", "a": "assistant:"}[new]]
            if fault == "end":
                grown.append((cost, audit, roles, lines))
                continue
            grown.append((cost + 3, audit + "D", roles, lines))
            if fault not in ("blank", "duplicate"):
                new, more = "a" if roles[-1:] == "u" else "u", fault == "truncated"
                grown.append((cost + 2 + more, audit + "R", roles + new, [*lines, {"u": "user:", "a": "assistant:"}[new] + text]))
                grown.append((cost + more, audit + "K", roles + (role[:1] or "?"), [*lines, f"{role}:{text}"]))
        fits = [g for g in grown if re.fullmatch("s?(ua)*u?", g[2])]
        options = [min(same) for _, same in groupby(sorted(fits, key=lambda g: g[2]), key=lambda g: g[2])]
    return min(o[:2] + (o[3],) for o in options if re.fullmatch("(s?(ua)+)?", o[2]))


def test_repairs_match_brute_force(spark):
    rows = _conversations(8, 80)
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    own = _by_id(rows, " ")
    assert got.keys() == own.keys()
    for c, r in got.items():
        faults, numbers = _faults(own[c]), {t for known, t, *_ in own[c] if known}
        cost, audit, lines = _cheapest(own[c], faults)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [t[2][:1] for t in own[c]]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversations_are_repaired_in_parts(spark):
    long = [(1, k, "assistant" if k % 2 else "user", f"{k}.") for k in range(9000) if k != 5000] + [(2, 0, "user", "x" * 300_000)]
    report, mended = repair.repair_conversations(spark.createDataFrame(long, SCHEMA))
    got = {r.conv_id: r for r in report.collect()}
    assert (got[1].gaps, got[1].cost, got[1].audit) == (1, 2, "K" * 5000 + "I" + "K" * 3999)
    assert (got[2].truncated, got[2].cost, got[2].audit) == (1, 3, "D")
    roles = [r.role for r in mended.where("conv_id = 1").orderBy("place").collect()]
    assert roles == ["user", "assistant"] * 4500
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_grammar_changes_no_repair():
    rng = random.Random(1)
    for _ in range(60):
        pattern = "".join(rng.choices(repair.LETTERS[:9], k=rng.randrange(1, 40)))
        rules: tuple[str, ...] = ()
        for _ in range(3):
            short = repair.shortened(pattern, rules)
            rules += tuple(sorted({short[k : k + 2] for k in range(len(short) - 1)})[:4])
        plain, ruled = (repair.cheapest_repair(repair.shortened(pattern, r), repair.symbol_tables(r)) for r in ((), rules))
        assert plain == ruled


@pytest.mark.parametrize("piece", [1, 5, 1000])
def test_hashes_of_keys_that_lie_on_several_partitions(monkeypatch, piece):
    monkeypatch.setattr(ordered_hash, "PIECE_CHARS", piece)
    rows = [(key, k, f"t{k}") for key, n in ((1, 3), (2, 40), (3, 1), (4, 2)) for k in range(n)]
    partitions = [rows[:2], rows[2:9], rows[9:20], [], rows[20:]]
    pieces = sorted((p for part in partitions for p in ordered_hash._hash_here(iter(part), 1, ",")), key=lambda p: p[:2])
    want = {key: hashlib.sha256(",".join(r[2] for r in own).encode()).hexdigest() for key, own in groupby(rows, key=lambda r: r[0])}
    assert dict(ordered_hash._hash_pieces(iter(pieces), 1, ",")) == want
