"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlens.llm import (
    decontamination,
    jaccard_join,
    kd_sharding,
    line_frequency,
    neighbour_classifier,
    packing,
    page_wrappers,
    quality_rules,
    url_lists,
)

WORDS = [f"w{i}" for i in range(400)]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _changed(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


ODD = [None, "", " \n\t", "one", "ONE", "é ß x", "x" * 50_000, "a b c d e f g"]
BASE = _text(1, 300)
TEXTS = [
    *ODD, *ODD, BASE, BASE, BASE.upper(), *(_changed(BASE, [k, k + 90]) for k in range(0, 200, 10)),
    _changed(BASE, list(range(0, 300, 12))), *(_text(k, 60) for k in range(10, 20)), _text(3, 9000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "here", "a column of the input") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(docs, empty):
    sets = [_shingles(t) for t in TEXTS]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_repeated_rows_hide_no_near_duplicates(spark):
    # Each text is close enough to its neighbours only, so links to more than one partner count.
    long = _text(77, 900).split(" ")
    chain = [(100 + k, " ".join(long[k * 20 : k * 20 + 300])) for k in range(30)]
    once = spark.createDataFrame([*chain, (1, ""), (2, _text(78, 50))], "doc_id long, text string")
    twice = once.union(once)
    got = [(r.doc_id, r.component_id) for r in jaccard_join.near_duplicate_groups(twice).collect()]
    assert sorted(got) == sorted(2 * [(1, 1), (2, 2), *((k, 100) for k, _ in chain)])
    assert sorted(r.doc_id for r in jaccard_join.drop_near_duplicates(twice).collect()) == [1, 2, 100]


def test_tree_join_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 6, (200, 8)).astype("u1")
    points[:9, 0] = jaccard_join.FULL  # so many or more
    group, part_of, size = np.sort(rng.integers(0, 9, 200)), rng.integers(0, 3, 200), points.sum(1, dtype=int)
    size[:9] += rng.integers(0, 900, 9)
    pairs = [p for i, j in jaccard_join.tree_join(group, size, part_of, points, 80, 100) for p in zip(i.tolist(), j.tolist())]
    found = {frozenset(p) for p in pairs}
    least = np.minimum(points[:, None], points[None])
    assert len(found) == len(pairs)
    assert found == {
        frozenset((a, b)) for a in range(200) for b in range(a)
        if group[a] == group[b] and part_of[a] != part_of[b]
        and (least[a, b].sum(dtype=int) * 180 >= 80 * (size[a] + size[b]) or (least[a, b] == jaccard_join.FULL).any())
    }


def test_tree_join_needs_little_memory_for_many_similar_points():
    n = 8192
    rng = np.random.default_rng(6)
    points = (20 + rng.integers(0, 2, (n, jaccard_join.COORDINATES))).astype("u1")
    found, size = 0, points.sum(1, dtype=int)
    tracemalloc.start()
    for i, _ in jaccard_join.tree_join(np.zeros(n, int), size, np.arange(n), points, 80, 100):
        found += len(i)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == n * (n - 1) // 2 and peak < 60 << 20


@pytest.mark.parametrize("windows_per_scan", [200_000, 60])
def test_benchmark_hits(spark, docs, windows_per_scan):
    items = [(1, _text(12, 60)), (2, "A, b c! D"), (2, "a b c d"), (None, None), (10, ""), (3, " ".join(BASE.split(" ")[40:70]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_hits(docs, bench, windows_per_scan=windows_per_scan)
    got = {r.doc_id: (sum(s.last - s.first for s in r.hit_spans), r.hit_items) for r in found.collect()}
    assert got[7] == got[15] == (4, ["2"])
    assert got[16] == got[18] == (30, ["3"]) and got[0] == got[1] == (0, [])
    assert got[TEXTS.index(_text(12, 60))] == (60, ["1"])
    clean = decontamination.remove_contaminated(docs, bench)
    assert {r.doc_id for r in clean.collect()} == {d for d, (n, _) in got.items() if n == 0}


def test_rules_learn_which_votes_to_trust(spark, docs, empty):
    patterns = np.array([[2, 2, 0], [2, 2, 2], [0, 0, 2], [0, 0, 0]])
    share, chance = quality_rules.fit_votes(patterns, np.array([450, 450, 50, 50]))
    assert abs(share - 0.9) < 0.05
    assert chance[1, 0, 2] > 0.95 and abs(chance[1, 2, 2] - 0.5) < 0.1
    rated = {r.doc_id: r for r in quality_rules.rate_quality(docs).collect()}
    assert len(rated) == len(TEXTS) and not rated[0].kept and rated[0].n_words == 0
    assert quality_rules.rate_quality(empty).count() == 0


def test_only_lines_that_a_site_repeats_are_dropped(spark, empty):
    rows = [(i, f"menu\nown line {i}\n\nshared" if i < 30 else f"own line {i}", "s") for i in range(300)]
    rows += [(900 + i, "menu\ncopied", "s") for i in range(200)] + [(1200, None, "s"), (1201, "menu", None), (1202, "menu", "t")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_frequency.drop_boilerplate_lines(pages, max_ratio=0.09).collect()}
    assert got[0] == "own line 0\n" and got[40] == "own line 40" and got[900] == "copied"
    assert (got[1200], got[1201], got[1202]) == (None, "menu", "menu")
    assert line_frequency.drop_boilerplate_lines(empty).count() == 0


def test_repeated_lines_are_found_on_small_sites_and_at_low_rates(spark):
    # Site: pages, how many of them have the notice, and whether it goes.
    sites = {"few": (3, 3, True), "small": (9, 4, True), "pair": (40, 2, False), "rare": (200, 10, False), "often": (200, 11, True), "tenth": (500, 43, True)}
    rows = [(s, k, f"own {k}" + "\nnotice" * (k < n)) for s, (pages, n, _) in sites.items() for k in range(pages)]
    pages = spark.createDataFrame(rows, "source string, doc_id long, text string")
    dropped = line_frequency.drop_boilerplate_lines(pages).groupBy("source").agg(F.sum("n_dropped_lines").alias("n"))
    assert {r.source: r.n for r in dropped.collect()} == {s: n * goes for s, (_, n, goes) in sites.items()}


def test_neighbours_tell_noise_from_text(spark, docs, empty):
    rows = [(_text(k, 80) if k % 2 else "%% ".join(random.Random(k).choices(WORDS, k=80)), k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "text string, label int")
    model = neighbour_classifier.fit(table.limit(200), "label")
    scored = neighbour_classifier.score_documents(table, model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.97
    assert {r.doc_id: r.score for r in neighbour_classifier.score_documents(docs, model).collect()}[0] == 0
    nothing = neighbour_classifier.fit(table.where("false"), "label")
    assert neighbour_classifier.score_documents(docs, nothing).agg(F.max("score")).first()[0] == 0


PAGE = (
    '<html><head><title>t</title></head><body><header><p>Site</p></header><nav><a>{0} menu</a></nav>'
    '<div class="ad">buy {0}</div><div class="text"><h1>Title {0}</h1><p>First &amp; {0}<br>line<p>  second\n{0} '
    '<script>x("</p>")</script></div><div id="comments">nice {0}</div><footer>same</footer>'
)


def test_articles_are_found_by_site(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(6)]
    rows += [(10, "http://b.example/", PAGE.format("b")), (11, None, PAGE.format("n")), (12, "nowhere", None), (13, "http://a.example/", "plain <3")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert all(got[k] == f"Title {k}\nFirst & {k} line\nsecond {k}" for k in range(6))
    assert got[10].startswith("Title b\nFirst & b line") and got[11].startswith("Title n") and got[12] == ""


def test_all_that_varies_is_kept_and_notices_go(spark):
    long = [_text(500 + k, 80) for k in range(8)]
    notice = "<p>Call 112 in an emergency</p>"
    layouts = [
        "<article><p>lead {0}</p><div class=body><p>{1}</p>" + notice + "</div></article>",
        "<div id=top><section><header class=entry-header><h1>lead {0}</h1></header><div class=text>{1}</div>" + notice + "</section></div>",
    ]
    rows = [(k, f"http://c.example/{k}", layouts[k % 2].format(k, long[k])) for k in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert got == {k: f"lead {k}\n{long[k]}" for k in range(8)}


def test_templates_come_from_all_pages_of_a_site(spark):
    # A rare layout with a notice of its own, and a site with one article at many addresses, all made up.
    notice = "<section><ul><li>Call 112</li><li>Stay calm</li></ul><h2>Lines</h2><p>Open day and night</p></section>"
    rows = [(k, f"http://d.example/{k}", f"<article><p>{_text(k, 20)}</p></article>") for k in range(300)]
    rows += [(k, f"http://d.example/{k}", f"<div><h1>{k}</h1><p>{_text(k, 20)}</p>{notice}</div>") for k in range(300, 306)]
    rows += [(k, f"http://e.example/{k}", f"<article><h1>{k}</h1><p>{BASE}</p></article>") for k in range(400, 406)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(pages).collect()}
    assert all(got[k] == _text(k, 20) for k in range(300))
    assert all(got[k] == f"{k}\n{_text(k, 20)}" for k in range(300, 306))
    assert all(got[k] == f"{k}\n{BASE}" for k in range(400, 406))


def test_every_layout_is_found(spark):
    outlines = [("s", "\n".join(f"0 {kind}{k}" for k in range(9))) for kind in "abcdefghij"]
    outlines += [("s", o + "\n0 more") for _, o in outlines] + [("t", "")]
    found = page_wrappers.find_layouts(spark.createDataFrame(outlines, "site string, outline string"), at_once=2).collect()
    assert sorted((r.site, r.outline) for r in found) == sorted(outlines)
    assert len({(r.site, r.layout) for r in found}) == 11 and all(r.layout[:4] == r.outline[:4] for r in found)


@pytest.mark.parametrize("wrapper", ["content-sidebar-wrap", "page has-sidebar", "site comments-open"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_names_of_layouts_hide_no_article(wrapper, tag):
    inner = f"<{tag}><h1>Title</h1><p>{BASE}</p></{tag}><div class=sidebar>other</div><div class=comments><article class=comment>nice</article></div>"
    page = page_wrappers.parse(f'<body><div class="ad">buy</div><div class="{wrapper}">{inner}</div></body>')
    assert page_wrappers.article(page, set()) == f"Title\n{BASE}"
    plain = page_wrappers.parse(f'<div class="has-sidebar"><h1>Title</h1><p>{BASE}</p></div><div class="ad">buy</div>')
    assert page_wrappers.article(plain, set()) == f"Title\n{BASE}"


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_and_keep_copies_together(spark, shards):
    rows = [(i, _text(i, 5 + i % 90)) for i in range(1500)] + [(2000 + i, "copy " * 20) for i in range(90)] + [(3000, None), (3001, "")]
    got = kd_sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards).collect()
    sizes, slots, places, texts = defaultdict(int), defaultdict(list), defaultdict(set), dict(rows)
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[raw].add(r.shard)
    assert len(got) == len(rows) and sorted(sizes) == list(range(shards))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())


def test_packed_pieces_give_back_the_ids(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(packing.token_pieces(docs, ranks, 256, with_ids=True).cache(), 256).collect():
        pieces[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 256
    assert packing.pack_documents(empty, ranks).count() == 0


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(3).integers(0, 50, 101)
    counts[0] = 0
    left = counts.copy()
    plan = packing.plan_sequences(counts, 100)
    for parts, times in plan:
        assert sum(parts) <= 100
        for p in parts:
            left[p] -= times
    assert not left.any()
    # No two pieces over half a sequence fit together.
    least = max((counts * np.arange(101)).sum() / 100, counts[51:].sum())
    assert sum(t for _, t in plan) <= 1.04 * least


def test_lists_apply_as_of_the_fetch(spark):
    events = spark.createDataFrame(
        [("l", "b.example", None, "add", 10), ("l", "b.example", None, "add", 10), ("l", "b.example", None, "remove", 20),
         ("l", "b.example", "", "add", 30), ("m", "a.b.example", "/x", "add", 5), (None, "b.example", "", "add", 1),
         ("z", "b.example", "", "add", 12), ("z", "b.example", "", "remove", 12)],
        "list string, domain string, path string, action string, at int",
    )
    urls = ["http://B.example/", "https://a.b.example:80/x/1?q", "http://notb.example/", "junk", None]
    captures = spark.createDataFrame([(u, t) for u in urls for t in (9, 10, 19, 20, 30, None)], "url string, fetched_at int")
    got = {(r.url, r.fetched_at): r.lists for r in url_lists.judge_captures(captures, events).collect()}
    assert [got[urls[0], t] for t in (9, 10, 19, 20, 30, None)] == [[], ["l"], ["l"], [], ["l"], []]
    assert [got[urls[1], t] for t in (9, 10, 20)] == [["m"], ["l", "m"], ["m"]]
    assert not any(v for (u, _), v in got.items() if u in urls[2:])


def test_a_path_covers_what_lies_below_it_alone(spark, empty):
    events = spark.createDataFrame(
        [("en", "a.example", "/en", "add", 1), ("dir", "a.example", "/de/", "add", 1)], "list string, domain string, path string, action string, at int"
    )
    want = {"/en": ["en"], "/en/": ["en"], "/en/news?x": ["en"], "/enough": [], "": [], "/de/x": ["dir"], "/de": []}
    captures = spark.createDataFrame([(p, f"http://a.example{p}", 2) for p in want], "path string, url string, fetched_at int")
    assert {r.path: r.lists for r in url_lists.judge_captures(captures, events).collect()} == want
    assert url_lists.judge_captures(captures.where("false"), events).count() == 0
