"""Phrases of test items in training texts, against a search of every window.  All texts are made up."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import decontamination as D

ITEM = "which of these seven rivers runs through the yellow market garden before it meets the northern sea at last"
REWORDED = "which of these seven rivers, runs through a yellow market near the garden before it meets the sea"


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(1)
    prose = lambda n: " ".join("the of and river stone garden window yellow seven market".split()[i] for i in rng.integers(10, size=n))
    items = [(1, ITEM), (2, "Short item"), (3, None), (4, " ... "), (5, prose(40)), (5, "again " + prose(14)), (6, "no " * 12), (None, prose(12)), (7, ITEM), (7, ITEM)]
    texts = [None, "", "a short ITEM here", "short", f"x {ITEM.upper()}! y", " ".join(ITEM.split()[3:13]), " ".join(ITEM.split()[3:12]), "no " * 30, f"{items[4][1]} {items[4][1]}", prose(3000), REWORDED]
    texts += [ITEM] * 3 + [" ".join(ITEM.split()[:9])] + [" ".join(ITEM.split()[9:])]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)] + [(None, ITEM, "w")], "doc_id long, text string, word string")
    return docs, spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, shard int")


def every_window(docs, benchmark):
    found = {}
    for d in docs.collect():
        w = words(d.text)
        for b in benchmark.collect():
            phrase = words(b.text)
            n = min(D.WINDOW, len(phrase))
            windows = {tuple(phrase[i : i + n]) for i in range(len(phrase) - n + 1)} if n and b.item_id is not None else ()
            at = {j for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows for j in range(i, i + n)}
            if at:
                found.setdefault((d.doc_id, b.item_id), set()).update(at)
    return found


def covered(index, matches, exact):
    keys = {(r.shard, r.place): r.key for r in D.indexed_texts(index).collect()}
    found = {}
    for r in matches.where("exact" if exact else "not exact").collect():
        found.setdefault((keys[r.shard, r.place], r.item), set()).update(range(r.start, r.end))
    return found


def test_exact_phrases(tables):
    docs, benchmark = tables
    index = D.positional_index(docs.repartition(3))
    assert {(r.key, r.n_words) for r in D.indexed_texts(index).collect()} == {(d.doc_id, len(words(d.text))) for d in docs.collect()}
    matches = D.find_items(index, benchmark)
    assert covered(index, matches, True) == every_window(docs, benchmark)
    near = covered(index, matches, False)
    assert {(10, 1), (10, 7)} <= set(near) and max(near[10, 1]) < len(words(REWORDED))


def test_items_in_several_sets(tables, monkeypatch):
    docs, benchmark = tables
    monkeypatch.setattr(D, "SET_WORDS", 40)
    monkeypatch.setattr(D, "CHUNK", 5)
    index = D.positional_index(docs)
    assert covered(index, D.find_items(index, benchmark), True) == every_window(docs, benchmark)


def test_words_covered(spark):
    rows = [([(3, 5), (0, 2), (4, 9), (1, 2)],), ([],), (None,)]
    got = spark.createDataFrame(rows, "s array<struct<start: int, end: int>>").select(D.words_covered(F.col("s"))).collect()
    assert [r[0] for r in got] == [8, 0, None]


def test_empty_tables(spark, tables):
    docs, benchmark = tables
    none = D.positional_index(docs.limit(0))
    assert D.find_items(none, benchmark).count() == 0 and D.indexed_texts(none).count() == 0
    assert D.find_items(D.positional_index(docs), benchmark.limit(0)).count() == 0
