"""Stages of the corpus pipeline on documents whose ids are null or shared."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def _text(seed: int, end: str = "") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) + end


def test_one_document_of_each_group_stays_whatever_its_id(spark, documents):
    unlike = [(key, _text(seed)) for seed, key in enumerate([None] * 8 + [7] * 8)]
    copies = [(key, text + " more") for key, text in unlike]
    docs = documents(*unlike, *copies, *unlike[:3], (20, _text(3, " other")))
    kept = corpus_pipeline.distinct_texts(spark, docs, "").collect()
    assert sorted(row.text[:400] for row in kept) == sorted(text[:400] for _, text in unlike)
    assert kept[0].asDict().keys() == set(docs.columns)


def test_a_rejected_text_takes_no_other_one_of_its_id_along(spark, documents, tmp_path):
    labelled = [(i, _text(i).replace(" ", "*** ") if i % 2 else _text(i)) for i in range(400)]
    spark.createDataFrame([(i, 1 - i % 2) for i, _ in labelled], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good, bad = _text(1000), _text(1001).replace(" ", "*** ")
    docs = documents(*labelled, (None, good), (None, bad), (900, good), (900, bad))
    kept = corpus_pipeline.good_texts(spark, docs, str(tmp_path)).filter("doc_id is null or doc_id = 900").collect()
    assert sorted(str(row.doc_id) for row in kept) == ["900", "None"] and {row.text for row in kept} == {good}


def test_only_characters_that_a_cut_has_split_are_lost(spark, documents):
    passage = _text(1)[:60]
    # The last two share the second byte of their first letter and what follows, but not the letter.
    texts = ["a \ufffd b", f"one {passage} \ufffd", f"two\ufffd {passage} \ufffdend é", "é" + passage[::-1], "ũ" + passage[::-1] + "\ufffd", None]
    docs = documents(*texts).withColumn("n_chars", F.length("text"))
    kept = {row.doc_id: row for row in corpus_pipeline.unrepeated_passages(spark, docs, "").collect()}
    assert [kept[i].text for i in (0, 1, 2, 3, 4, 5)] == [texts[0], texts[1], "two\ufffdend é", texts[3], "\ufffd", ""]
    assert kept[2].n_chars == 9 and kept[0].asDict().keys() == set(docs.columns)


def test_benchmark_passages_go_and_the_rest_is_encoded(spark, documents, tmp_path):
    item = _text(5)[:200]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.uncontaminated(spark, documents(_text(6), f"x {item} y", None), str(tmp_path))
    assert sorted(row.doc_id for row in clean.collect()) == [0, 2]
    ids = {row.doc_id: row.ids for row in corpus_pipeline.token_ids(spark, clean, "").collect()}
    assert len(ids[0]) > 80 and ids[2] == []
