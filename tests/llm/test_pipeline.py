"""Every stage of the corpus pipeline on odd rows, repeated rows, an empty table and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaks string, n_dropped string, component string, _language string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    passage = " ".join(f"item{rng.randrange(900)}" for _ in range(30))
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    line = "This line is shared by very many documents of the table."
    words = {"en": "the of and with from this that have some words".split(), "de": "der die und nicht ein auch über schön mehr".split()}
    rows = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choice(words[lang]) + str(rng.randrange(90)) * (k % 3 == 0) for k in range(80)), lang))
    rows = [(i, f"{line}\n{t}" if i < 10 else t, lang) for i, t, lang in rows]
    rows += [(100, rows[20][1] + " more", "en"), (101, f"{rows[21][1]} {passage} {rows[23][1]}", "de"), (102, "", "en"),
             (103, None, None), (104, "12 34 %%", "en"), rows[30]]
    docs = [(i, t, lang, "made up", len(t or ""), "a", "b", "c", "d") for i, t, lang in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        rows = result.collect()
        kept[name] = sorted(r.doc_id for r in rows)
        if name != "tokens":
            assert result.columns == docs.columns, name
            assert {(r.leaks, r.n_dropped, r.component, r["_language"]) for r in rows} == {("a", "b", "c", "d")}, name
        else:
            assert all(r.intact and r.n_tokens == len(r.ids) for r in rows)
        if name == "shared lines":
            assert [r.doc_id for r in rows if "shared by very many" in (r.text or "")] == [9]
    everyone = sorted(r.doc_id for r in docs.collect())
    assert kept["language"] == [i for i in everyone if i not in (102, 103, 104)]
    assert kept["shared lines"] == kept["tokens"] == everyone
    assert kept["near duplicates"] == sorted(set(everyone) - {100})
    assert kept["benchmark leaks"] == [i for i in everyone if i != 101]


def test_whole_pipeline(spark, folder):
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == list(range(60))
