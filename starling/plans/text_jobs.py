"""Text jobs over tips and reviews: vocabularies, TF-IDF, LSA topics, sentiment and profiles.

Every text model is fitted on the whole table, repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import two_digit_year
from starling.operators import text as tx
from starling.operators.tips import last_per_pair, with_known_ids
from starling.plans.common import materialise
from starling.sources import read_holdout, read_lexicon, read_ratings, read_reviews, read_tips

TIP_VOCABULARY = 60_000
TIP_TOPICS = 30
REVIEW_VOCABULARY = 40_000
REVIEW_TOPICS = 40
TIP_KEY = ["user_id", "business_id", "date", "text"]


@dataclass
class TextModel:
    """A fitted text model: vocabulary with idf, and the SVD loadings per term."""

    vocab: DataFrame
    loadings: DataFrame
    k: int
    max_n: int


def fit_text_model(spark: SparkSession, rows: DataFrame, size: int, k: int, max_n: int) -> TextModel:
    """Fit vocabulary and SVD basis on ``rows``, one per stored ``text``."""
    vocab = materialise(tx.vocabulary(rows, size, max_n))
    loadings = materialise(tx.basis_table(spark, vocab, tx.fit_svd_basis(rows, vocab, k, max_n)))
    return TextModel(vocab, loadings, k, max_n)


def _doc_id(cols: list[str]):
    return F.md5(F.to_json(F.struct(*cols)))


def distinct_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc, user_id, business_id, date, text, copies`` for every distinct tip."""
    return (read_tips(spark, data_dir).groupBy(*TIP_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("doc", _doc_id(TIP_KEY)))


def tip_model(spark: SparkSession, data_dir: str, size: int = TIP_VOCABULARY, k: int = TIP_TOPICS) -> TextModel:
    return fit_text_model(spark, read_tips(spark, data_dir), size, k, max_n=2)


def topics_of(docs: DataFrame, model: TextModel) -> DataFrame:
    """``doc, topics`` for every document (zero vector when it has no vocabulary term)."""
    weights = tx.tfidf(docs, ["doc"], model.vocab, model.max_n)
    projected = tx.project(weights, ["doc"], model.loadings, model.k)
    return (docs.select("doc").join(projected, "doc", "left")
            .select("doc", F.coalesce("topics", tx.zero_topics(model.k)).alias("topics")))


def tip_ngram_vocabulary(spark: SparkSession, data_dir: str, size: int = TIP_VOCABULARY) -> DataFrame:
    """The most frequent 1- and 2-grams of all tips with count, df and smoothed idf."""
    return tx.vocabulary(read_tips(spark, data_dir), size, max_n=2)


def tip_tfidf(spark: SparkSession, data_dir: str, size: int = TIP_VOCABULARY) -> DataFrame:
    """L2-normalised TF-IDF of every distinct tip over the tip vocabulary."""
    vocab = materialise(tip_ngram_vocabulary(spark, data_dir, size))
    docs = distinct_tips(spark, data_dir)
    weights = tx.tfidf(docs, ["doc"], vocab, max_n=2)
    return weights.join(docs.select("doc", *TIP_KEY), "doc").select(*TIP_KEY, "term", "weight")


def tip_lsa_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of every distinct tip onto the top 30 right singular vectors."""
    model = tip_model(spark, data_dir)
    docs = distinct_tips(spark, data_dir)
    return topics_of(docs, model).join(docs.select("doc", *TIP_KEY), "doc").select(*TIP_KEY, "topics")


def _sentiment_columns(scores: str = "s"):
    return [F.col(f"{scores}.neg").alias("neg"), F.col(f"{scores}.neu").alias("neu"),
            F.col(f"{scores}.pos").alias("pos"), F.col(f"{scores}.compound").alias("compound")]


def tip_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound scores of every distinct tip."""
    lexicon = read_lexicon(spark, data_dir)
    tips = read_tips(spark, data_dir).select(*TIP_KEY).distinct()
    return tx.with_sentiment(tips, "text", lexicon, "s").select(*TIP_KEY, *_sentiment_columns())


def tip_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known pair, the last tip's sentiment, topic vector and two-digit year.

    The text model is fitted on all tips before any filtering or deduplication.
    """
    model = tip_model(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    known = with_known_ids(read_tips(spark, data_dir), read_ratings(spark, data_dir), read_holdout(spark, data_dir))
    last = materialise(last_per_pair(known).withColumn("doc", _doc_id(TIP_KEY)))
    topics = topics_of(last.select("doc", "text").distinct(), model)
    scored = tx.with_sentiment(last, "text", lexicon, "s").join(topics, "doc")
    return scored.select("user_id", "business_id", *_sentiment_columns(), "topics",
                         two_digit_year("date").alias("tip_year"))


# Reviews -----------------------------------------------------------------------------------

def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review_id (repeated deliveries are identical) with ``doc`` and ``copies``."""
    reviews = read_reviews(spark, data_dir)
    counted = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies"))
    return (reviews.dropDuplicates(["review_id"]).join(counted, "review_id")
            .withColumn("doc", F.col("review_id")))


def review_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound scores of every distinct review."""
    lexicon = read_lexicon(spark, data_dir)
    reviews = read_reviews(spark, data_dir).select("review_id", "text").dropDuplicates(["review_id"])
    return tx.with_sentiment(reviews, "text", lexicon, "s").select("review_id", *_sentiment_columns())


def review_model(spark: SparkSession, data_dir: str, size: int = REVIEW_VOCABULARY,
                 k: int = REVIEW_TOPICS) -> TextModel:
    return fit_text_model(spark, read_reviews(spark, data_dir), size, k, max_n=1)


def review_vocabulary(spark: SparkSession, data_dir: str, size: int = REVIEW_VOCABULARY) -> DataFrame:
    """The most frequent unigrams of all reviews with count, df and smoothed idf."""
    return tx.vocabulary(read_reviews(spark, data_dir), size, max_n=1)


def review_tfidf(spark: SparkSession, data_dir: str, size: int = REVIEW_VOCABULARY) -> DataFrame:
    """L2-normalised unigram TF-IDF of every distinct review."""
    vocab = materialise(review_vocabulary(spark, data_dir, size))
    docs = distinct_reviews(spark, data_dir)
    return (tx.tfidf(docs.select("doc", "text"), ["doc"], vocab, max_n=1)
            .select(F.col("doc").alias("review_id"), "term", "weight"))


def review_lsa_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of every distinct review onto the top 40 right singular vectors."""
    model = review_model(spark, data_dir)
    docs = distinct_reviews(spark, data_dir)
    return topics_of(docs.select("doc", "text"), model).select(F.col("doc").alias("review_id"), "topics")


def _array_mean(col: str, k: int):
    """Element-wise mean of equal-length arrays in a group (a partial aggregate per element)."""
    return [F.avg(F.col(col)[i]).alias(f"_t{i}") for i in range(k)]


def review_user_topic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the element-wise mean topic vector of their distinct reviews."""
    model = review_model(spark, data_dir)
    docs = materialise(distinct_reviews(spark, data_dir))
    t = topics_of(docs.select("doc", "text"), model).join(docs.select("doc", "user_id"), "doc")
    k = model.k
    return (t.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *_array_mean("topics", k))
            .select("user_id", "n", F.array(*[F.col(f"_t{i}") for i in range(k)]).alias("topics")))


def review_profiles(spark: SparkSession, data_dir: str, key: str, model: TextModel) -> DataFrame:
    """Per ``key``: mean sentiment, mean topic vector and mean two-digit year of distinct reviews."""
    lexicon = read_lexicon(spark, data_dir)
    docs = materialise(distinct_reviews(spark, data_dir))
    t = topics_of(docs.select("doc", "text"), model)
    scored = (tx.with_sentiment(docs, "text", lexicon, "s").join(t, "doc")
              .select(key, "s", "topics", two_digit_year("date").alias("year")))
    k = model.k
    return (scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("s.neg").alias("neg"), F.avg("s.neu").alias("neu"),
        F.avg("s.pos").alias("pos"), F.avg("s.compound").alias("compound"), *_array_mean("topics", k),
        F.avg("year").alias("mean_year"))
        .select(key, "n", "neg", "neu", "pos", "compound",
                F.array(*[F.col(f"_t{i}") for i in range(k)]).alias("topics"), "mean_year"))


def review_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_profiles(spark, data_dir, "user_id", review_model(spark, data_dir))


def review_business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_profiles(spark, data_dir, "business_id", review_model(spark, data_dir))
