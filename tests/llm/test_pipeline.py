"""Each stage of the corpus pipeline acts on its input, and a failed run goes on."""

import os
import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: toxic ones, copies, a shared passage, a leaked item and odd rows."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("corpus"))
    make = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    passage, item = make(40), make(30)
    rows, labels = [], []
    for i in range(400):
        words = make(60)
        if i % 8 == 0:
            words[20:20] = ["you", "grumblor", "zorkface"]
        if i % 8 == 1 and i < 40:
            words[10:10] = passage
        if i in (50, 52):
            words[30:30] = item
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 8 == 0)))
    rows += [(500 + i, rows[3][1] + " more") for i in range(5)] + [(600, None), (601, ""), (602, " \n"), (None, "no id")]
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    write([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS, "documents")
    write(labels, "doc_id bigint, toxic int", "labels")
    write([(1, " ".join(item)), (2, None)], "item_id bigint, text string", "benchmark")
    return folder


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(os.path.join(tables, "documents.parquet"))


def test_toxic_documents_go(spark, tables, docs):
    kept = pipeline.drop_toxic(spark, docs, tables)
    assert ids(docs) - ids(kept) == set(range(0, 400, 8)) and kept.columns == docs.columns


def test_one_of_each_class_of_copies_stays(spark, tables, docs):
    assert ids(docs) - ids(pipeline.drop_near_duplicates(spark, docs, tables)) == {500, 501, 502, 503, 504}


def test_repeated_passages_are_cut(spark, tables, docs):
    kept = {r.doc_id: r for r in pipeline.cut_repeats(spark, docs, tables).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert set(before) - set(kept) == {501, 502, 503, 504}
    assert kept[1].text == before[1] and len(kept[9].text.split()) == 60 and kept[9].n_chars == len(kept[9].text)
    assert {i for i in kept if kept[i].text != before[i]} == {9, 17, 25, 33, 52, 500}


def test_documents_with_benchmark_items_go(spark, tables, docs):
    assert ids(docs) - ids(pipeline.drop_leaks(spark, docs, tables)) == {50, 52}


def test_stages_take_an_empty_table(spark, tables, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_a_failed_run_goes_on(spark, tables, workdir, monkeypatch):
    done = []
    watched = [(name, lambda *a, name=name, stage=stage: done.append(name) or stage(*a)) for name, stage in pipeline.STAGES]

    def fail(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(pipeline, "STAGES", [*watched[:2], ("repeated_passages", fail), *watched[3:]])
        pipeline.run(spark, tables, workdir)
    monkeypatch.setattr(pipeline, "STAGES", watched)
    encoded = pipeline.run(spark, tables, workdir)
    assert done == [name for name, _ in pipeline.STAGES]
    assert ids(encoded) == set(range(400)) - set(range(0, 400, 8)) - {50} | {600, 601, 602, None}
