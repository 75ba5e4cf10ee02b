"""Fingerprints, spelling variants and resampling, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import fingerprints, resampling, spelling

from .conftest import ODD_TEXTS


def test_fingerprints_agree_as_often_as_weighted_terms_overlap(spark, documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "AT_ONCE", 30)  # a text's terms are looked at in several parts
    rng = random.Random(3)
    texts = []
    for pair in range(150):
        words = [f"w{i}of{pair}" for i in range(150)]  # of its own, so that the errors are independent
        own = rng.choices(words, [1 / (i + 1) for i in range(150)], k=rng.randint(5, 200))
        texts += [" ".join(own), " ".join(own[len(own) * rng.randint(0, 9) // 10:] + rng.choices(words, k=20))]
    errors = []
    for one, other in zip(texts[::2], texts[1::2]):
        a, b = Counter(one.split()), Counter(other.split())
        agree = [np.frombuffer(bytes.fromhex(fingerprints.fingerprint(text)), np.uint16) for text in (one, other)]
        errors.append((agree[0] == agree[1]).mean() - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05

    rows = fingerprints.with_fingerprints(documents(*texts[:4], texts[0].upper(), *ODD_TEXTS).withColumn("fingerprint", F.lit(1)))
    zero = F.lit("0" * fingerprints.SAMPLES * fingerprints.DIGITS)
    got = rows.select("text", "fingerprint", fingerprints.likeness(F.col("fingerprint"), zero).alias("empty")).collect()
    assert len(got) == 5 + len(ODD_TEXTS) and got[0].fingerprint == got[4].fingerprint == fingerprints.fingerprint(texts[0])
    assert all((row.empty == 1) == (not (row.text or "").strip()) for row in got)
    assert rows.columns[-1] == "fingerprint" and fingerprints.with_fingerprints(documents((1, "a")).limit(0)).isEmpty()


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_tables_are_not_broadcast(documents, capsys):
    docs = documents(*["house houses hause"] * 3)
    spelling.neighbours(spelling.word_counts(docs)).explain()
    spelling.spelling_forms(docs).explain()
    assert "SortMergeJoin" in (plans := capsys.readouterr().out) and "Broadcast" not in plans


def test_spelling_forms_equal_brute_force(spark, documents):
    rng = random.Random(5)
    counts = Counter()
    for _ in range(250):
        counts["".join(rng.choices("abbé", k=rng.randint(4, 7)))] += rng.choice([1, 3, 4, 7, 16, 40])
    occurrences = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(occurrences)
    docs = documents(*["; ".join(occurrences[i::40]).replace("a", "A", 3) for i in range(40)], *ODD_TEXTS[:5])
    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in kept if _one_letter_apart(word, other)] for word in kept}
    forms = {}
    for word, n in kept.items():
        best = min(near[word], key=lambda other: (-kept[other], other), default=None)
        forms[word] = best if best and kept[best] >= 2 * n else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    expected = sorted((word, forms[word] or "", root(word), n, len(near[word]), kept.get(forms[word])) for word, n in kept.items())
    got = sorted((row.word, row.form or "", row.root, row.n, row.n_near, row.form_n) for row in spelling.spelling_forms(docs).collect())
    assert got == expected
    assert max(len(own) for own in near.values()) > 3 and any(forms[form] for form in forms.values() if form)
    assert spelling.spelling_forms(docs.limit(0)).isEmpty()


def test_only_latin_letters_make_words(documents):
    rows = spelling.spelling_forms(documents("Don't ÉTÉ été2x", *ODD_TEXTS), least_length=1, least_count=1).collect()
    assert {"don", "t", "ÉtÉ", "été", "x"} < {row.word for row in rows}


@pytest.mark.parametrize("samples", [50_000, 7])
def test_resampling_equals_brute_force(spark, documents, monkeypatch, samples):
    monkeypatch.setattr(resampling, "MOST_SAMPLES", samples)
    rng = random.Random(2)
    aims = ["news about the town " * 5, None, "Town news; 3 é"]
    texts = [" ".join(rng.choices(["news", "Town", "the", "win", "casino", "é3", "about-it"], k=rng.randint(15, 40))) for _ in range(300)]
    docs = documents(*texts, *[(1000 + i, text) for i, text in enumerate(ODD_TEXTS) if not isinstance(text, tuple)], (7, texts[7]), (None, texts[8]))

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(feature.encode()) % 10_000 for feature in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    rows = [(row.doc_id, *buckets(row.text)) for row in docs.collect()]
    source, target = Counter(b for *_, found in rows for b in found), Counter(b for text in aims for b in buckets(text)[1])
    s, t, scored = sum(source.values()), sum(target.values()), []
    for doc_id, n_words, found in rows:
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((n_words < 20, -weight - math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), -1 if doc_id is None else doc_id, len(found), weight))
    drawn = sum(not short for short, *_ in scored) * 25 // 100
    expected = [(doc_id, n, weight, -score, i + 1 if i < drawn else None) for i, (_, score, doc_id, n, weight) in enumerate(sorted(scored))]
    got = [(-1 if row.doc_id is None else row.doc_id, row.n_features, row.weight, row.score, row["rank"])
           for row in resampling.resample(docs, spark.createDataFrame([(text,) for text in aims], "text string")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert resampling.resample(docs.limit(0), docs).isEmpty()
