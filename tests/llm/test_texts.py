"""Corpus operators on single texts, against brute force, the tokenizer libraries and round trips."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm import byte_pairs, chat_format, decontaminate, token_counts, url_filter

from .conftest import ODD_TEXTS


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _random_texts(n: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choice("aabcdé \n\t \x1c.'s!!12²\u3000的<|>") for _ in range(60)) for _ in range(n)]


def test_token_ids_equal_the_library_and_decode_to_the_text(spark, documents):
    ranks = _file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    docs = documents(*_random_texts(300), "a" * 5000, *[(1000 + i, t if not isinstance(t, tuple) else t[1]) for i, t in enumerate(ODD_TEXTS)])
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_token_counts_equal_the_library(spark, documents):
    content = _file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(content)
    docs = documents(*_random_texts(300), "a<|endoftext|> b", "x  <|endoftext|>  <|endoftext|>y", *ODD_TEXTS)
    expected = sorted((str(row.doc_id), len((row.text or "").encode()), len(library.encode(row.text or "", add_special_tokens=False))) for row in docs.collect())
    assert sorted((str(row.doc_id), row.n_bytes, row.n_tokens) for row in token_counts.count_tokens(docs, content).collect()) == expected


def test_encoders_forget_texts_without_blanks():
    texts = ["".join(random.Random(i).choices("的一是不了", k=500)) for i in range(50)]
    counter, encoder = token_counts.UnitLengths(_file("byte_bpe_50k.json").decode()), byte_pairs.TextEncoder(byte_pairs.read_ranks(_file("byte_bpe_50k.tiktoken")))
    assert counter.count(["a b", *texts])[1:] == [len(encoder.encode(text)) for text in texts]
    assert set(counter.known) == {"a", " b"} and not encoder and not encoder.parts


def test_conversations_read_back_as_they_were(spark):
    # Invented turns with control strings of several templates.
    turns = [(1, 0, "system", "<|start|>x<|text|>"), (1, 1, "user", None), (1, 2, "user", "<\\|next|> </s>"), (1, 3, "assistant", "[/INST] \\"),
             (1, 4, "assistant", "<|end|>"), (2, 0, None, "a"), (None, 5, "assistant", "b"), (2, 0, "assistant", "same turn")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = {row.conv_id: row for row in formatted.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                        chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(turn) for turn in rows[1].turns] == [(role or "", text or "") for conv, _, role, text in turns if conv == 1]
    assert rows[1].learned == "[/INST] \\<|end|>"
    assert rows[1].formatted.count("<|start|>") == 3
    assert [tuple(turn) for turn in rows[2].turns] == [("", "a"), ("assistant", "same turn")]
    assert rows[None].learned == "b"


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_brute_force(spark, documents):
    long_item = " ".join(f"w{i}" for i in range(14))
    items = [(1, long_item), (2, "Three short WORDS"), (3, None), (4, "..."), (5, long_item)]
    docs = documents(f"before {long_item.upper()}, after", "three, short! words three short words", "three short", " ".join(long_item.split()[:9]), *ODD_TEXTS)
    windows: dict[tuple[str, ...], set[int]] = {}
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    expected = []
    for row in docs.collect():
        words, hits, found = _words(row.text), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hits.update(range(i, i + len(window)))
                    found |= own
        expected.append((str(row.doc_id), len(words), sorted(hits), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, table).collect()
    assert sorted((str(row.doc_id), row.n_words, row.hits, sorted(row.item_ids)) for row in got) == sorted(expected)
    clean = decontaminate.without_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not hits for _, _, hits, _ in expected)
    assert decontaminate.contamination(docs, table.limit(0)).filter("size(hits) > 0").isEmpty()


def test_longest_url_rule_wins_and_the_rest_is_judged_by_its_likeness(spark):
    rules = [url_filter.Rule("net", "/", False), url_filter.Rule("good.net", "/en/", True)]
    urls = ["http://a.GOOD.net/en/1?x", "http://good.net/de/", "http://notgood.net/en/", "x://net", None, "no url", *[f"http://good.net/en/{i}/news" for i in range(50)],
            *[f"http://casino{i}.net/win" for i in range(50)], "http://casino7.org/win", "http://good.org/en/5/news"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {row.page_id: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a.good.net", "/en/1", "good.net/en/", "allow")
    assert [rows[i].rule for i in range(1, 6)] == ["net/", "net/", None, None, None]
    assert (rows[4].host, rows[4].path) == (rows[5].host, rows[5].path) == ("", "")
    assert [rows[len(urls) - 2].verdict, rows[len(urls) - 1].verdict] == ["block", "allow"]
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()


def test_urls_that_differ_in_their_query_only_can_get_different_verdicts(spark):
    rules = [url_filter.Rule("bad.net", "/", False), url_filter.Rule("good.net", "/", True)]
    urls = [f"http://{side}.net/{i}?{query}" for i in range(100) for side, query in (("good", "topic=news"), ("bad", "win=casino"))]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://x.org/1?topic=news", "http://x.org/1?win=casino"])), "page_id long, url string")
    rows = {row.page_id: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert [rows[i].verdict for i in (200, 201)] == ["allow", "block"]
    assert rows[200].path == rows[201].path == "/1"
