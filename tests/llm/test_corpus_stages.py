"""Each stage of the corpus pipeline on made-up documents: what goes, what stays, and which columns come out."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string, n_chars long, Quality string"


def passage(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(words))


@pytest.fixture()
def rng():
    return random.Random(12)


def table(spark, texts: dict):
    return spark.createDataFrame([(i, "web", t, len(t or ""), "kept") for i, t in texts.items()], SCHEMA).repartition(3)


def texts_of(df, columns):
    assert df.columns == columns
    return {r.doc_id: r.text for r in df.collect()}


def test_bad_documents_go(spark, rng, scratch_dir):
    words = [passage(rng, 200, letters).split() for letters in ("stuvwxyz", "abcdefgh")]
    texts = {i: " ".join(rng.choices(words[i % 2], k=60)) for i in range(120)}
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = table(spark, texts)
    assert texts_of(corpus_pipeline.keep_good(spark, docs, scratch_dir), docs.columns) == {i: t for i, t in texts.items() if i % 2}


def test_recurring_lines_go(spark, rng, scratch_dir):
    own = {i: [passage(rng, 8), passage(rng, 9)] for i in range(30)}
    docs = table(spark, {i: f"{a}\nAll rights of this page are with the club\n{b}" for i, (a, b) in own.items()} | {99: None})
    got = corpus_pipeline.without_boilerplate(spark, docs, scratch_dir)
    assert texts_of(got, docs.columns) == {i: "\n".join(x) for i, x in own.items()} | {99: None}
    assert all(r.n_chars == len(r.text) for r in got.where("text is not null").collect())


def test_one_document_of_each_group_stays(spark, rng, scratch_dir):
    texts = {i: passage(rng, 100) for i in range(20)} | {90: None, 91: "", 92: ""}
    copies = {100 + i: texts[i % 3] for i in range(30)} | {200 + i: f"{texts[i]} one more word" for i in range(5)}
    docs = table(spark, texts | copies)
    assert texts_of(corpus_pipeline.one_of_each_group(spark, docs, scratch_dir), docs.columns) == texts


def test_benchmark_passages_go(spark, rng, scratch_dir):
    item = passage(rng, 30)
    texts = {i: passage(rng, 50) for i in range(10)} | {50: None}
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, texts | {20: f"{passage(rng, 9)} {item.upper()}!", 21: " ".join(item.split()[5:15])})
    assert texts_of(corpus_pipeline.without_benchmark(spark, docs, scratch_dir), docs.columns) == texts


def test_texts_are_back_after_encoding(spark, rng, scratch_dir):
    texts = {1: passage(rng, 50), 2: "naïve  漢字\n\n<|endoftext|>", 3: ""}
    rows = corpus_pipeline.to_tokens(spark, table(spark, texts), scratch_dir).collect()
    assert {r.doc_id: r.text for r in rows} == texts and all(r.n_tokens == len(r.token_ids) for r in rows)
