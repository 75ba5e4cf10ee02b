"""Corpus operators that compare documents with each other, against brute force and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starling.llm import language_model, near_duplicates, quality_model, quality_rules, repeated_text

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Invented texts with shared passages, edited copies, exact copies and short rows."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 30, 120]))) for _ in range(120)]
    for source in rng.choices(made, k=80):
        edited = source.split()
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        made.append(" ".join(edited))
    return made + [made[0] + " " + made[1], made[2], "ab" * 200, "ab" * 90]


def test_removed_bytes_equal_brute_force(documents, texts):
    docs = documents(*texts, *[(900 + i, t) for i, t in enumerate(ODD_TEXTS) if not isinstance(t, tuple)], (950, "word " * 40), (950, "word " * 40), (None, texts[5]))
    rows = [(float("inf") if row.doc_id is None else row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    first: dict[bytes, float] = {}
    for doc_id, data in rows:
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], doc_id), doc_id)
    expected = []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"x" * 50
        expected.append((doc_id, bytes(b for b, out in zip(data, gone) if not out), [m.span() for m in re.finditer(b"x+", bytes(gone))]))
    got = [(float("inf") if row.document.doc_id is None else row.document.doc_id, bytes(row.kept), [tuple(run) for run in row.removed])
           for row in repeated_text.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert repeated_text.remove_repeats(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("options, size", [({"shingle": 4}, 4), ({}, 5)])
def test_near_duplicate_groups_equal_brute_force(documents, texts, options, size):
    docs = documents(*texts, *[(900 + i, t) for i, t in enumerate(ODD_TEXTS) if not isinstance(t, tuple)])
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        sets[row.doc_id] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if root == before:
            break
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(docs, **options).collect()}
    assert got == {i: (len(own), root[i]) for i, own in sets.items()}
    assert len(set(root.values())) < len(root) - 20
    assert near_duplicates.near_duplicates(docs.limit(0)).isEmpty()
    assert near_duplicates.near_duplicates(documents((1, "a b"), (1, "a b"), (1, "c"), (None, "a b"))).count() == 4


def test_large_groups_of_near_copies_equal_brute_force(documents, monkeypatch):
    # Invented texts: copies that drift away from the first one step by step, so most aren't like their leader.
    monkeypatch.setattr(near_duplicates, "CELL", 6)
    rng = random.Random(9)
    text = [f"w{i}" for i in range(120)]
    made = []
    for step in range(90):
        made.append(" ".join(text))
        text[rng.randrange(120)] = f"v{step}"
    made += [" ".join([*made[0].split()[:119 - i], *[f"x{i}"] * i]) for i in range(1, 40)]
    rng.shuffle(made)
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, made)]
    root = list(range(len(sets)))
    near = [(a, b) for a in root for b in root if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(documents(*made)).collect()}
    assert got == dict(enumerate(root))


def test_counts_of_word_pairs_compress_to_little():
    counts = np.random.default_rng(1).integers(0, 200, 20_000)
    packed = language_model._packed(counts)
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 1.1 * len(counts)
    assert (language_model._unpacked(pa.chunked_array([[packed], [packed]]), np.int64) == [*counts, *counts]).all()


def test_word_model_has_exact_counts_and_beats_single_words(documents, texts):
    docs = documents(*texts, *ODD_TEXTS)
    training = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    rows, counts = docs.collect(), Counter()
    for row in rows:
        if row.doc_id is not None and row.doc_id % 4:
            counts.update(language_model.tokens(row.text or ""))
    total = sum(counts.values())
    expected = []
    for row in rows:
        read = language_model.tokens(row.text or "")
        base = sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in read)
        expected.append((str(row.doc_id), len(read), sum(counts[t] > 0 for t in read), total, round(base, 6)))
    got = language_model.score_texts(docs, training).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(expected)
    apart = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 0]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)
    assert all(r.score == 0 for r in language_model.score_texts(docs, F.lit(False)).collect())
    assert language_model.score_texts(docs.limit(0), training).isEmpty()


def test_word_model_holds_every_pair_of_the_corpus(documents, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    rng = random.Random(5)
    made = [" ".join(f"w{i} v{i}" for i in rng.choices(range(900), k=20)) for _ in range(400)]
    docs = documents(*made, "w1 v1 new w2")
    pairs, counts = Counter(), Counter()
    for text in made:
        read = language_model.tokens(text)
        counts.update(read)
        pairs.update(zip([language_model.END, *read], read))
    followers, total = Counter(context for context, _ in pairs), sum(counts.values())

    def probability(context, token):
        alone = (counts[token] - 0.5 if counts[token] else 0.5 * len(counts)) / total
        if not counts[context]:
            return alone
        return max(pairs[context, token] - 0.5, 0) / counts[context] + 0.5 * followers[context] / counts[context] * alone

    assert sum(probability(b"w1", token) for token in [*counts, b"new"]) == pytest.approx(1)
    for row in language_model.score_texts(docs, F.col("doc_id") < 400).collect():
        read = language_model.tokens([*made, "w1 v1 new w2"][row.doc_id])
        assert row.score == pytest.approx(sum(log10(probability(*pair)) for pair in zip([language_model.END, *read], read)))


def _labelled(spark, n: int):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(70)]
        rows.append((i, " ".join(w + "***" if i % 5 == 0 else w for w in words), "en", int(i % 5 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_quality_scores_separate_held_out_labels(spark, documents):
    rows = _labelled(spark, 600)
    scored = quality_model.score_quality(rows, rows.filter("doc_id % 3 > 0").select("doc_id", "quality"))
    apart = scored.join(rows.drop("text"), "doc_id").filter("doc_id % 3 = 0")
    assert apart.filter("(score >= 0.3) != (quality = 1)").count() <= 4
    odd = quality_model.score_quality(documents(*ODD_TEXTS), rows.select("doc_id", "quality").limit(0)).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in odd)


def test_rules_keep_good_texts_and_count_exactly(spark, documents):
    rows = _labelled(spark, 4000)
    judged = quality_rules.judge_quality(rows, rows.select("doc_id", "quality")).join(rows.select("doc_id", "quality"), "doc_id")
    assert judged.filter("quality = 1 and not kept").count() <= 0.04 * 3200
    assert judged.filter("quality = 0 and kept").count() <= 8
    odd = quality_rules.judge_quality(documents("a b c a b c d", "x\ny\nx\n\n x\nx", *[(50, t) if not isinstance(t, tuple) else t for t in ODD_TEXTS]), rows.limit(0)).collect()
    by_id = {row.doc_id: row for row in odd}
    assert (by_id[0].n_words, by_id[0].n_repeat_words, by_id[0].word_chars) == (7, 6, 7)
    assert (by_id[1].n_dup_lines, by_id[1].n_repeat_words) == (2, 0)
    assert len(odd) == 2 + len(ODD_TEXTS)


def test_a_few_hundred_labels_prove_a_cutoff(spark):
    rows = _labelled(spark, 400)
    judged = quality_rules.judge_quality(rows, rows.select("doc_id", "quality")).join(rows.select("doc_id", "quality"), "doc_id")
    assert judged.filter("kept != (quality = 1)").isEmpty()
    few = rows.filter("doc_id < 80")
    assert quality_rules.judge_quality(few, few.select("doc_id", "quality")).filter("not kept").isEmpty()


def test_binomial_bound_is_exact(spark):
    row = spark.range(1).select(quality_rules._at_most(F.lit(7), F.lit(500), 0.02).alias("p")).first()
    assert row.p == pytest.approx(sum(comb(500, k) * 0.02**k * 0.98 ** (500 - k) for k in range(8)))
