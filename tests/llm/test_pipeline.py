"""The whole way from documents to sequences, on texts made up for the test with known fates."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dispatchlens.llm import line_frequency, packing, queries
from dispatchlens.operators.storage import run_dir

WORDS = [f"{a}{b}" for a in ("lor", "sit", "amet", "dol", "con", "ven") for b in ("em", "us", "a", "ora", "ique", "endo", "is")]


def _text(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def _noise(seed: int) -> str:
    return "%% ".join(random.Random(seed).choices("#$%&*0123456789", k=120))


NOTICE = "This site uses cookies to make it better for you"
LEAK = _text(900, 40)


@pytest.fixture(scope="module")
def tables(spark):
    docs = [(k, f"{NOTICE}\n{_text(k)}" if k < 20 else _text(k) if k % 2 else _noise(k), f"site{k % 2}") for k in range(160)]
    docs += [(200, _text(1), "x"), (201, _text(1) + " more", "x"), (202, f"{_text(202)} {LEAK}", "x")]
    docs += [(203, None, None), (204, "", "x"), (205, "\n \n", "site0"), (206, f"{NOTICE}\n\n", "site0"), (207, _text(207, 6000), "x")]
    folder = run_dir(spark, "test-pipeline")
    rows = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumns({
        "lang": F.lit("la"), "n_chars": F.char_length("text").cast("long"),
        # Columns of the input that are named like those that the stages work with.
        "score": F.lit("own score"), "n_words": F.lit("own words"), "n_dropped_lines": F.lit("own lines"),
    })
    rows.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 20 or k % 2), 0) for k in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        assert {tuple(r) for r in docs.select("score", "n_words", "n_dropped_lines").collect()} == {("own score", "own words", "own lines")}
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good = {*range(20), *range(21, 160, 2)}
    rated, cleaned, single, clean = kept
    assert good | {200, 201, 202, 207} == set(rated) - {205, 206}
    assert not any(NOTICE in text for text in cleaned.values()) and cleaned[3] == _text(3) and not {205, 206} & set(cleaned)
    assert set(cleaned) - set(single) == {200, 201} and set(single) - set(clean) == {202}

    pieces, used = defaultdict(int), defaultdict(int)
    for r in corpus_pipeline.run(spark, tables).collect():
        pieces[r.doc_id] += r.length
        used[r.sequence_id] += r.length
    encoding = packing.tokenizer(queries.ranks_file())
    assert pieces == {d: len(packing.token_ids(encoding, t)) + 1 for d, t in clean.items()}
    assert max(used.values()) <= 2048


def test_the_end_of_a_text_is_one_token():
    encoding = packing.tokenizer(queries.ranks_file())
    assert packing.token_ids(encoding, "a <|endoftext|> b") == [64, 220, 50256, 275]


@pytest.mark.parametrize("pages", [40, 440])
def test_lines_that_belong_to_texts_stay(spark, pages):
    code = "\n".join(["def f() {{", *(f"  step {{0}} {k}" for k in range(8)), "}}", "References", *(f"[{k}] book {{0}}" for k in range(8)), "}}"])
    rows = [("s", k, f"Home\nOwn text {k}\n\n" + (code.format(k) if k % 10 == 0 else f"more {k}") + "\nContact us") for k in range(pages)]
    found = line_frequency.drop_boilerplate_lines(spark.createDataFrame(rows, "source string, doc_id long, text string"))
    texts = {r.doc_id: r.text.split("\n") for r in found.collect()}
    assert texts[0].count("}") == 2 and "References" in texts[0]
    assert not any({"Home", "Contact us"} & set(t) for t in texts.values())
