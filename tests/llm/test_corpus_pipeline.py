"""The corpus pipeline on small tables; all texts and addresses are made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

# Columns that stages use themselves ride along as extra ones.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long, marked_id string, copy int"


def _prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("ka lo mi re tu sa ven dor".split(), k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    draw = random.Random(8)
    out = {k: _prose(draw, 3000 if k == 3 else 120) for k in range(10)}
    passage = _prose(draw, 25)
    out |= {20: out[3], 21: out[3] + " ka", 22: f"{_prose(draw, 40)} {passage} {_prose(draw, 40)}", 30: None, 31: "", 32: "12 !"}
    return out | {40: f"write to jo@mail.example {_prose(draw, 50)}", 41: _prose(draw, 30_000), -1: passage}


def _folder(spark, scratch, name, rows, passages) -> str:
    folder = os.path.join(scratch, name)
    rows = [(k, t, "xx", None, len(t or ""), 7, "m", 1) for k, t in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(passages, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, scratch, texts):
    rows = [(k, t) for k, t in texts.items() if k >= 0]
    rows += [(0, texts[0]), (0, texts[0]), (20, texts[20]), (None, texts[1])]
    folder = _folder(spark, scratch, "corpus", rows, [(1, texts[-1]), (2, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        kept.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda k: (k is None, k)))
    identified = [0, 0, 0, *range(1, 10), 20, 20, 21, 22, 40, 41, None]
    assert kept[0] == identified
    assert kept[1] == [*range(10), 22, 40, 41, None]
    assert kept[2] == kept[3] == [*range(10), 40, 41, None]
    masked = docs.where("doc_id = 40").first()
    assert masked.text == texts[40].replace("jo@mail.example", "[EMAIL]") and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids == set(kept[3])
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_distinct_texts_of_a_repeated_id_stay(spark, scratch, texts):
    rows = [(1, texts[1]), (5, texts[3]), (5, texts[4]), (5, texts[4]), (5, texts[1]), (6, texts[4]), (None, texts[1])]
    docs = spark.read.parquet(f"{_folder(spark, scratch, 'reused', rows, [])}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    wanted = [(1, texts[1]), (5, texts[3]), (5, texts[4]), (None, texts[1])]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, wanted))


def test_nothing_in_nothing_out(spark, scratch):
    assert corpus_pipeline.run(spark, _folder(spark, scratch, "empty", [], [])).count() == 0


def _languages(spark, rows):
    return spark.createDataFrame([(k, t, lang, None, 1, 7, "m", 1) for k, (t, lang) in enumerate(rows)], SCHEMA)


def test_predicted_language_goes_on(spark, monkeypatch):
    draw = random.Random(3)
    other = lambda: " ".join("".join(draw.choices("gru fip wex jom".split(), k=3)) for _ in range(60))
    rows = [(_prose(draw, 60), "aa") for _ in range(12)] + [(other(), "bb") for _ in range(12)]
    rows += [(_prose(draw, 60), None), (other(), None), (other(), "aa"), ("12 !", "aa"), (None, "bb")]
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, _languages(spark, rows), "").collect()}
    assert found == {**dict.fromkeys([*range(12), 24], "aa"), **dict.fromkeys([*range(12, 24), 25, 26], "bb")}
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ["bb"])
    kept = corpus_pipeline.identify_language(spark, _languages(spark, rows), "").collect()
    assert {r.doc_id for r in kept} == {*range(12, 24), 25, 26}


def test_a_table_without_languages_keeps_its_documents(spark, scratch, texts):
    docs = _languages(spark, [(t, None) for t in texts.values()])
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(t for t in texts.values() if t and any(map(str.isalpha, t)))
    assert {r.lang for r in kept} == {None}
