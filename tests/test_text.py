"""Text jobs: vocabularies and TF-IDF against SQL, topics against NumPy, sentiment by its rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, run_duckdb
from starling.operators import text as tx
from starling.plans import text_jobs, text_sql

CASES = [
    (text_jobs.tip_ngram_vocabulary, text_sql.TIP_NGRAM_VOCABULARY),
    (text_jobs.review_vocabulary, text_sql.REVIEW_VOCABULARY),
    (text_jobs.tip_tfidf, text_sql.TIP_TFIDF),
    (text_jobs.review_tfidf, text_sql.REVIEW_TFIDF),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), run_duckdb(sql, sf001))


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame([(1, "good food"), (2, "good service"), (3, "bad food")], "doc int, text string")
    vocab = tx.vocabulary(docs, 100, max_n=2)
    w = {r.term: r.weight for r in tx.tfidf(docs, ["doc"], vocab, max_n=2).filter("doc = 1").collect()}
    assert w["good"] == pytest.approx(0.517856, abs=1e-6)
    assert w["food"] == pytest.approx(0.517856, abs=1e-6)
    assert w["good food"] == pytest.approx(0.680919, abs=1e-6)


def test_topics_match_numpy_svd(spark, sf0001):
    docs = text_jobs.distinct_reviews(spark, sf0001).select("doc", "text", "copies")
    model = text_jobs.fit_text_model(spark, docs, 500, 5, max_n=1)
    weights = tx.tfidf(docs, ["doc"], model.vocab, 1).collect()
    terms = sorted(r.term for r in model.vocab.collect())
    ti = {t: i for i, t in enumerate(terms)}
    doc_ids = sorted({r.doc for r in weights})
    di = {d: i for i, d in enumerate(doc_ids)}
    x = np.zeros((len(doc_ids), len(terms)))
    for r in weights:
        x[di[r.doc], ti[r.term]] = r.weight
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    got = {r.doc: np.array(r.topics) for r in text_jobs.topics_of(docs.select("doc", "text"), model).collect()}
    for j in range(5):
        if j + 1 < len(s) and s[j] - s[j + 1] < 1e-6:
            continue
        v = vt[j] if vt[j][np.argmax(np.abs(vt[j]))] >= 0 else -vt[j]
        expect = x @ v
        for d, i in di.items():
            assert got[d][j] == pytest.approx(expect[i], rel=1e-6, abs=1e-8)


def test_svd_of_a_large_vocabulary_matches_numpy(spark):
    # Made-up texts: four subjects of different weight over 4,000 words, repeated rows, and texts without words.
    rng = np.random.default_rng(4)
    subject = rng.choice(4, 900, p=[0.5, 0.25, 0.15, 0.1])
    texts = [" ".join(f"w{w}" for w in [*rng.integers(0, 4000, 30), *(4000 + 5 * s + rng.integers(0, 5, 12))]) for s in subject]
    docs = spark.createDataFrame([(text,) for text in [*texts, texts[0], texts[0], "", None]], "text string")
    vocab = tx.vocabulary(docs, 10_000)
    idf = {row.term: row.idf for row in vocab.orderBy("term").collect()}
    assert len(idf) > 3000
    at = {term: i for i, term in enumerate(idf)}
    x = np.zeros((len(texts) + 2, len(idf)))
    for row, text in zip(x, [*texts, texts[0], texts[0]]):
        for word in text.split():
            row[at[word]] += idf[word]
        row /= np.linalg.norm(row)
    expected = np.linalg.svd(x, full_matrices=False)[2][:4].T
    expected = expected * np.sign(expected[np.abs(expected).argmax(0), np.arange(4)])
    assert np.allclose(tx.fit_svd_basis(docs, vocab, 4), expected, atol=1e-6)


def test_sentiment_rules(spark):
    # Short review-like sentences made up for the test.
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "token string, valence double")
    rows = spark.createDataFrame([("a", "good"), ("b", "not good"), ("c", "very good"), ("d", "good!!"),
                                  ("e", "GOOD food here"), ("f", "bad but good"), ("g", "")],
                                 "id string, text string")
    out = {r.id: r.s for r in tx.with_sentiment(rows, "text", lex, "s").collect()}
    assert out["a"].compound > 0 and out["b"].compound < 0
    assert out["c"].compound > out["a"].compound and out["d"].compound > out["a"].compound
    assert out["e"].compound > 0 and out["f"].compound > 0
    assert out["g"].compound == 0 and out["g"].neu == 0
    for s in out.values():
        assert -1 <= s.compound <= 1


def test_sentiment_words_lie_between_white_space(spark):
    # Texts made up for the test: inner and outer punctuation, line feeds inside words, no words at all.
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("well-made", 1.0)], "token string, valence double")
    texts = {"so-good bad.": -2.5, "go\nod": 1.9, "(Good), \u00a0'bad'": -0.6, "good\u3000well-made!!!!!": 2.9 + 4 * 0.292, "good/bad": 0, "bad's": 0, "\U0001f600 !!": 0, "...": 0}
    rows = spark.createDataFrame([(text,) for text in [*texts, None, " \n\t"]], "text string")
    scores = {row.text: row.s for row in tx.with_sentiment(rows, "text", lex, "s").collect()}
    for text, total in texts.items():
        assert scores[text].compound == pytest.approx(total / (total ** 2 + 15) ** 0.5, abs=1e-4), text
        assert scores[text].neg + scores[text].neu + scores[text].pos == pytest.approx(1, abs=0.002)
    assert scores["..."].neu == scores["good/bad"].neu == 1
    assert tuple(scores[None]) == tuple(scores[" \n\t"]) == (0, 0, 0, 0)


def test_review_sentiment_of_each_review_once(spark, tmp_path):
    # Reviews made up for this test.
    rows = [("a", "The food was good!"), ("a", "The food was good!"), ("b", "A table by the door."), ("c", "")]
    reviews = spark.createDataFrame(rows, "review_id string, text string")
    reviews.write.parquet(str(tmp_path / "reviews.parquet"))
    spark.createDataFrame([("good", 1.9)], "token string, valence double").write.parquet(str(tmp_path / "lexicon.parquet"))
    scores = {r.review_id: r for r in text_jobs.review_sentiment_scores(spark, str(tmp_path)).collect()}
    assert len(scores) == 3
    assert scores["a"].compound == pytest.approx(2.192 / (2.192 ** 2 + 15) ** 0.5, abs=1e-3)
    assert scores["b"][1:] == (0.0, 1.0, 0.0, 0.0)
    assert scores["c"][1:] == (0.0, 0.0, 0.0, 0.0)


def test_each_text_is_weighed_on_its_own(spark, capsys):
    docs = spark.createDataFrame([(1, "good food good place"), (2, "bad food"), (3, None)], "doc int, text string")
    weights = tx.tfidf(docs, ["doc"], tx.vocabulary(docs, 3).localCheckpoint(), 1)
    weights.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(doc" not in plan and "Aggregate" not in plan
    assert {row.doc for row in weights.collect()} == {1, 2}
