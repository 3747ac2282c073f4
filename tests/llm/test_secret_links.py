"""Secrets in texts. All credentials are made up for the tests and open nothing."""

from __future__ import annotations

import random
import re

from dispatchlens.llm import secret_links
from dispatchlens.llm.secret_links import secret_spans

KEY = "AKIA" + "ABCD1234" * 2
MIXED = "wJa1rXUtnFEM1K7MDENGbPxRf1CY"


def test_sure_secrets_match_the_plain_patterns():
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rng = random.Random(2)
    parts = ["Password", "token", "api_KEY", "apikey", " ", " ", "=", ":", '"', "abc", "x1y2z3w4", "deadbeef" * 4, "AKIA", "0123456789AB", "é", "ſ", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        got = [s for s in secret_spans(text) if s[0] in secret_links.ALONE]
        assert got == sorted(want, key=lambda s: (s[1], secret_links.ALONE.index(s[0]))), text


def _kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in secret_spans(text)]


def test_weak_parts_count_only_together():
    assert _kinds("user = bob and nothing else") == _kinds(f"a hash {MIXED} alone") == _kinds("see https://db.example/") == []
    both = f"user = bob\npass: hunter2x\nhost=db.example:5432 {MIXED}"
    assert _kinds(both) == [
        ("identifier", "user = bob"), ("secret", "pass: hunter2x"), ("endpoint", "host=db.example:5432"), ("secret", MIXED),
    ]
    assert _kinds(f"{KEY} {MIXED}") == [("access", KEY), ("secret", MIXED)]
    # A blank line or a long way between them separates the parts.
    assert _kinds("user = bob\n \npass: hunter2x") == _kinds("user = bob" + " x" * 300 + " pass: hunter2x") == []


def test_secrets_of_a_table(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n", None), (4, f"é token={'x' * 9}", "d"), (4, f"é token={'x' * 9}", "d"), (5, "user=bob " + "aB3" * 400_000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(3)
    found = secret_links.find_secrets(docs, out="spans")
    assert found.columns == ["doc_id", "text", "secrets", "spans"]
    listed = sorted((r.doc_id, r.spans) for r in found.select("doc_id", secret_links.span_list(found["spans"]).alias("spans")).collect())
    assert listed == [(1, ""), (2, ""), (3, ""), (4, "assign:2:17"), (4, "assign:2:17"), (5, "")]
    assert secret_links.find_secrets(docs).columns == docs.columns
    assert secret_links.find_secrets(docs.where("false")).count() == 0
