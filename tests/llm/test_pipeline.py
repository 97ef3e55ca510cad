"""The corpus pipeline on a made-up corpus with every kind of odd row."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cohortlens.llm import near_duplicates, neighbours, passages
from llm.texts import documents_frame

# Invented word parts stand for languages.
PARTS = {"aa": ["kal", "um", "tor", "ine"], "bb": ["sch", "öd", "ung", "ver"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_text string"


def _prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(2, 5))) for _ in range(words))


def _write(spark, folder, rows, items):
    table = [(i, x, lang, None, len(x or ""), "own") for i, x, lang in rows]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_decide_on_rows(spark, tmp_path):
    rng = random.Random(2)
    # Long texts only, as in a collection of books: they are learned from all the same.
    rows = [(i, _prose(rng, lang := rng.choice(list(PARTS)), 3000), lang) for i in range(40)]
    passage, leak = _prose(rng, "aa", 60), _prose(rng, "bb", 15)
    unset, clashing = _prose(rng, "aa", 50), [_prose(rng, "bb", 50), _prose(rng, "aa", 50)]
    rows += [(50, f"{_prose(rng, 'aa', 30)} {passage} {_prose(rng, 'aa', 30)}", "aa") for _ in range(2)]
    rows += [(None, unset, None), (60, clashing[0], "bb"), (60, clashing[1], "aa"), (61, f"{_prose(rng, 'bb', 40)} {leak}", "bb")]
    rows += [(70, "same " + clashing[0][::-1], "bb")] * 4 + [(80, None, "aa"), (81, "", "aa"), (82, "12 … !", None)]
    _write(spark, tmp_path, rows, [(1, leak), (2, rows[0][1].split()[0]), (3, None)])
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        kept[name] = sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in docs.collect())
    plain = sorted((-1 if i is None else i, x) for i, x, _ in rows if x and i != 82)
    assert kept["language"] == plain
    assert kept["near_duplicates"] == sorted(set(plain))
    cut = kept["repeated_passages"]
    assert [i for i, _ in cut] == [i for i, _ in sorted(set(plain))] and sum(passage in x for _, x in cut) == 1
    assert {x for i, x in cut if i != 50} == {x for i, x in plain if i != 50}
    assert kept["benchmark"] == [row for row in cut if row[0] != 61]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(3)
    _write(spark, tmp_path / "some", [(i, _prose(rng, "aa", 40), "aa") for i in range(30)], [(1, _prose(rng, "bb", 12))])
    assert corpus_pipeline.run(spark, str(tmp_path / "some")).filter("n_tokens > 40").count() == 30
    _write(spark, tmp_path / "none", [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_texts_of_one_id(spark):
    shared = " ".join(f"w{i}" for i in range(20))
    rows = [(1, shared), (2, f"{shared} end"), (2, "x y"), (2, f"a b {shared}"), (None, shared)]
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in passages.without_repeats(documents_frame(spark, rows)).collect())
    assert found == [(0, 20, 0), (1, 20, 0), (2, 2, 0), (2, 21, 20), (2, 22, 20)]


def test_long_chains_of_groups_join(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    labels = spark.createDataFrame([(i, i) for i in range(310)], "node long, label long")
    found = near_duplicates.merge_labels(labels, links).collect()
    assert {r.node: r.label for r in found} == {i: 0 if i < 300 else i for i in range(310)}


@pytest.mark.parametrize("count", [1, 15, 25])
def test_small_tables_return_all_neighbours(spark, count):
    rng = random.Random(count)
    vectors = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(count)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors, k=20).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == ({min(20, count - 1)} if count > 1 else set())
