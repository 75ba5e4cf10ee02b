"""Text features over tables of short texts: n-gram vocabulary, TF-IDF, LSA topics, sentiment.

Tokens are maximal runs of two or more Unicode letters, digits or underscores of the
lower-cased text.  The vocabulary keeps the ``size`` terms with the highest total count (ties
by term), with ``idf = ln((1 + docs) / (1 + df)) + 1``.  TF-IDF rows are raw counts times idf,
L2-normalised.  Topics are the projection of a row onto the top-k right singular vectors of
the uncentred TF-IDF matrix, computed with MLlib's distributed SVD; the basis (vocabulary x k)
is model-sized, bounded by the vocabulary size parameter.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators.svd import right_singular_vectors

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Largest vocabulary-sized table (terms with idf, or terms with loadings) shipped to every task.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def _broadcast_if_bounded(table: DataFrame, bytes_per_row: int) -> DataFrame:
    """Hint a broadcast only when the measured row count keeps the table under the limit;
    beyond it the planner's shuffle join is used."""
    if table.count() * bytes_per_row <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(table)
    return table


def tokens(text: str | Column = "text") -> Column:
    """Lower-cased word tokens, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def ngrams(toks: Column, max_n: int = 2) -> Column:
    """Unigrams followed by the adjacent-token n-grams up to ``max_n``, joined by one space."""
    out = toks
    for n in range(2, max_n + 1):
        grams = F.transform(F.sequence(F.lit(0), F.size(toks) - n),
                            lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
        out = F.concat(out, F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>")))
    return out


def vocabulary(docs: DataFrame, size: int, max_n: int = 1, text: str = "text") -> DataFrame:
    """``term, count, df, idf`` for the ``size`` most frequent terms (ties by term).

    ``docs`` has one row per document, repeats counted.  Each row gives its terms once for the
    count and its distinct terms once for ``df``, so both add up by term before the shuffle.
    """
    n_docs = docs.count()
    terms = docs.select(tokens(text).alias("_toks")).select(ngrams(F.col("_toks"), max_n).alias("_terms"))
    marked = F.concat(F.transform("_terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("row"))),
                      F.transform(F.array_distinct("_terms"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("row"))))
    stats = terms.select(F.inline(marked)).groupBy("term").agg(F.sum("n").alias("count"), F.sum("row").alias("df"))
    top = stats.orderBy(F.col("count").desc(), F.col("term").asc()).limit(int(size))
    return top.select("term", "count", "df",
                      (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def _weighed(docs: DataFrame, terms: list[Row], max_n: int, text: str) -> DataFrame:
    """``docs`` with ``_row``, the normalised TF-IDF row of each text: a sparse vector over ``terms``.

    Each text is weighed on its own, so no task holds the counts of many texts and nothing is shuffled.
    """
    # Tokens get their own projection: the n-gram lambda reads the array once per position, and
    # an inlined tokenizer would be re-run for every position of every text.
    toks = docs.withColumn("_toks", F.coalesce(tokens(text), F.array().cast("array<string>")))
    counts = CountVectorizerModel.from_vocabulary([row.term for row in terms], "_terms", "_counts")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense([row.idf for row in terms]), inputCol="_counts", outputCol="_raw")
    vectors = weigh.transform(counts.transform(toks.withColumn("_terms", ngrams(F.col("_toks"), max_n))))
    return Normalizer(inputCol="_raw", outputCol="_row").transform(vectors)


def tfidf(docs: DataFrame, doc_cols: list[str], vocab: DataFrame, max_n: int = 1, text: str = "text") -> DataFrame:
    """``doc_cols..., term, weight``: L2-normalised TF-IDF over the vocabulary.

    ``docs`` has one row per document.  The vocabulary is bounded by its size parameter.
    """
    terms = vocab.select("term", "idf").orderBy("term").collect()
    if not terms:
        return docs.select(*doc_cols, F.lit("").alias("term"), F.lit(0.0).alias("weight")).filter(F.lit(False))
    row = F.unwrap_udt("_row")
    entries = _weighed(docs, terms, max_n, text).select(*doc_cols, F.inline(F.arrays_zip(row["indices"].alias("_place"), row["values"].alias("weight"))))
    places = docs.sparkSession.createDataFrame([(i, row.term) for i, row in enumerate(terms)], "_place int, term string")
    return entries.join(_broadcast_if_bounded(places, bytes_per_row=96), "_place").select(*doc_cols, "term", "weight")


def fit_svd_basis(docs: DataFrame, vocab: DataFrame, k: int, max_n: int = 1, text: str = "text") -> np.ndarray:
    """Top-``k`` right singular vectors (vocabulary x k, in term order) of the uncentred TF-IDF matrix.

    ``docs`` has one row per document, repeats counted; its rows become sparse vectors without a shuffle.
    """
    terms = vocab.select("term", "idf").orderBy("term").collect()
    if not terms:
        return np.zeros((0, k))
    return right_singular_vectors(_weighed(docs.select(text), terms, max_n, text).select("_row"), len(terms), k)


def basis_table(spark, vocab: DataFrame, basis: np.ndarray) -> DataFrame:
    """``term, loadings`` rows of the basis (one row per vocabulary term, in term order)."""
    terms = [r.term for r in vocab.select("term").orderBy("term").collect()]
    data = [(t, [float(x) for x in basis[i]]) for i, t in enumerate(terms)]
    return spark.createDataFrame(data, T.StructType([T.StructField("term", T.StringType()),
                                                     T.StructField("loadings", T.ArrayType(T.DoubleType()))]))


def project(weights: DataFrame, doc_cols: list[str], loadings: DataFrame, k: int) -> DataFrame:
    """``doc_cols..., topics``: each document's TF-IDF row times the basis.

    Documents without a vocabulary term get a zero vector only if present in ``weights``;
    callers left-join to their documents and fill zeros.
    """
    scaled = (weights.join(_broadcast_if_bounded(loadings, bytes_per_row=96 + 8 * k), "term")
              .select(*doc_cols, "weight", "loadings"))
    # One partial sum per component: a long document is reduced term by term, never listed.
    sums = [F.sum(F.col("weight") * F.col("loadings")[i]).alias(f"_c{i}") for i in range(k)]
    return (scaled.groupBy(*doc_cols).agg(*sums)
            .select(*doc_cols, F.array(*[F.col(f"_c{i}") for i in range(k)]).alias("topics")))


def zero_topics(k: int) -> Column:
    return F.array_repeat(F.lit(0.0), k)


# Sentiment ---------------------------------------------------------------------------------

# Intensifiers that raise (first list) or lower (second list) the next sentiment word.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply", "enormously",
    "entirely", "especially", "exceptionally", "extremely", "fabulously", "fully", "greatly", "highly",
    "hugely", "incredibly", "intensely", "majorly", "more", "most", "particularly", "purely", "quite",
    "really", "remarkably", "so", "substantially", "thoroughly", "totally", "tremendously", "unbelievably",
    "unusually", "utterly", "very",
]
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "kinda", "less", "little", "marginally", "occasionally", "partly",
    "scarcely", "slightly", "somewhat",
]
# Words that negate a sentiment word up to three tokens later.
NEGATIONS = [
    "not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere", "cannot", "can't",
    "don't", "doesn't", "didn't", "isn't", "wasn't", "aren't", "weren't", "won't", "wouldn't", "shouldn't",
    "couldn't", "hasn't", "haven't", "hadn't", "without", "rarely", "seldom", "dont", "didnt", "isnt",
    "wasnt", "cant", "wont",
]
# Rule constants of the lexicon-and-rule scorer (Hutto and Gilbert, 2014).
BOOST_INCREMENT = 0.293
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
COMPOUND_ALPHA = 15.0

# Punctuation at the outer ends of the pieces between white space.
OUTER_PUNCTUATION = r"(?U)(?<=^|\s)[\p{P}$+<=>^`|~]+|[\p{P}$+<=>^`|~]+(?=\s|$)"


def _with_valences(df: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """``df`` with the words of its texts (``_s_raw``, ``_s_low``) and a map ``_s_found`` of those in the lexicon.

    The distinct words of all texts are joined to the lexicon, so neither has to fit anywhere whole.
    """
    pieces = F.split(F.regexp_replace("_s_text", OUTER_PUNCTUATION, ""), r"(?U)\s+")
    words = (df.withColumn("_s_text", F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit("")))
             .withColumn("_s_raw", F.filter(pieces, lambda word: word != ""))
             .withColumn("_s_low", F.transform("_s_raw", lambda word: F.lower(word)))
             .withColumn("_s_key", F.md5("_s_text")))
    valences = lexicon.groupBy(F.lower("token").alias("token")).agg(F.max("valence").alias("valence"))
    found = (words.select("_s_key", F.explode("_s_low").alias("token")).distinct().join(valences, "token")
             .groupBy("_s_key").agg(F.map_from_entries(F.collect_list(F.struct("token", "valence"))).alias("_s_found")))
    return words.join(found, "_s_key", "left")


def with_sentiment(df: DataFrame, text: str, lexicon: DataFrame, out: str = "sentiment") -> DataFrame:
    """Add struct column ``out`` = ``neg, neu, pos, compound`` from lexicon valences and rules.

    Line feeds are deleted first.  Words are the pieces between white space without outer punctuation;
    case doesn't matter for their valence.  A blank or null text has four zeros, one without a word of
    the lexicon is neutral.

    Per word: its valence; +/-0.733 for an all-capital word in a text that is not all
    capitals; +/-0.293 per intensifier one to three words before (scaled 1, 0.95, 0.9); times
    -0.74 when a negation occurs one to three words before; times 0.5 before and 1.5 after
    the word "but".  The sum gains 0.292 per exclamation mark (at most four) in its direction;
    compound = s / sqrt(s^2 + 15); neg/neu/pos are the shares of negative, neutral and positive
    mass.
    """
    ups = F.array(*[F.lit(w) for w in BOOSTERS_UP])
    downs = F.array(*[F.lit(w) for w in BOOSTERS_DOWN])
    negs = F.array(*[F.lit(w) for w in NEGATIONS])
    staged = (_with_valences(df, text, lexicon)
              .withColumn("_s_val", F.transform("_s_low", lambda t: F.coalesce(F.try_element_at("_s_found", t), F.lit(0.0))))
              .withColumn("_s_caps", F.transform("_s_raw", lambda t: (t == F.upper(t)) & (t != F.lower(t))))
              .withColumn("_s_mixed", F.exists("_s_caps", lambda x: x) & F.exists("_s_caps", lambda x: ~x))
              .withColumn("_s_but", F.array_position("_s_low", F.lit("but"))))
    low, val, caps = F.col("_s_low"), F.col("_s_val"), F.col("_s_caps")
    but_pos = F.col("_s_but")

    def word_score(base, i):
        sign = F.signum(base)
        caps_boost = F.when(F.col("_s_mixed") & F.try_element_at(caps, i + 1), sign * F.lit(CAPS_INCREMENT)) \
            .otherwise(F.lit(0.0))
        boost = F.lit(0.0)
        negated = F.lit(False)
        for dist, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            prev = F.when(i - dist >= 0, F.try_element_at(low, F.greatest(i - dist + 1, F.lit(1))))
            boost = boost + F.when(F.array_contains(ups, prev), sign * F.lit(BOOST_INCREMENT * scale)) \
                .when(F.array_contains(downs, prev), -sign * F.lit(BOOST_INCREMENT * scale)).otherwise(F.lit(0.0))
            negated = negated | F.coalesce(F.array_contains(negs, prev), F.lit(False))
        v = base + caps_boost + boost
        v = F.when(negated, v * F.lit(NEGATION_SCALAR)).otherwise(v)
        v = (F.when(but_pos == 0, v).when(i + 1 < but_pos, v * F.lit(BUT_BEFORE))
             .when(i + 1 > but_pos, v * F.lit(BUT_AFTER)).otherwise(v))
        return F.when(base == 0, F.lit(0.0)).otherwise(v)

    staged = staged.withColumn("_s_adj", F.transform(val, lambda base, i: word_score(base, i)))
    bangs = F.least(F.length("_s_text") - F.length(F.replace("_s_text", F.lit("!"), F.lit(""))),
                    F.lit(MAX_EXCLAMATIONS))
    staged = (staged.withColumn("_s_emph", bangs.cast("double") * F.lit(EXCLAMATION_INCREMENT))
              .withColumn("_s_sum", F.aggregate("_s_adj", F.lit(0.0), lambda a, x: a + x))
              .withColumn("_s_pos", F.aggregate("_s_adj", F.lit(0.0),
                                                lambda a, x: a + F.when(x > 0, x + 1).otherwise(F.lit(0.0))))
              .withColumn("_s_neg", F.aggregate("_s_adj", F.lit(0.0),
                                                lambda a, x: a + F.when(x < 0, x - 1).otherwise(F.lit(0.0))))
              .withColumn("_s_neu", F.aggregate("_s_adj", F.lit(0.0),
                                                lambda a, x: a + F.when(x == 0, F.lit(1.0)).otherwise(F.lit(0.0)))))
    total, emph = F.col("_s_sum"), F.col("_s_emph")
    total = F.when(total > 0, total + emph).when(total < 0, total - emph).otherwise(total)
    pos = F.when(F.col("_s_pos") > F.abs(F.col("_s_neg")), F.col("_s_pos") + emph).otherwise(F.col("_s_pos"))
    neg = F.when(F.abs(F.col("_s_neg")) > F.col("_s_pos"), F.col("_s_neg") - emph).otherwise(F.col("_s_neg"))
    staged = staged.withColumn("_s_total", total).withColumn("_s_p", pos).withColumn("_s_n", F.abs(neg))
    mass = F.col("_s_p") + F.col("_s_n") + F.col("_s_neu")

    wordless = F.col("_s_text").rlike(r"(?U)\S").cast("double")

    def share(x, without_words=F.lit(0.0)):
        return F.when(mass > 0, F.round(x / mass, 3)).otherwise(without_words)

    result = F.struct(share(F.col("_s_n")).alias("neg"), share(F.col("_s_neu"), wordless).alias("neu"),
                      share(F.col("_s_p")).alias("pos"),
                      F.round(F.col("_s_total") / F.sqrt(F.col("_s_total") * F.col("_s_total")
                                                         + F.lit(COMPOUND_ALPHA)), 4).alias("compound"))
    temp = [c for c in staged.columns if c.startswith("_s_")]
    return staged.withColumn(out, result).drop(*temp)
