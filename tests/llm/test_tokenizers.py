"""Token alignment and encoding against the tokenizer libraries and a brute-force comparison.  All texts are made up."""

import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import alignment, bpe

TEXTS = [
    None, "", " ", "  ", "a", "two  blanks \n\tand\r\n lines;\r\n x ", "<s> x</s><|endoftext|> <0x0A>", "▁ stands for a blank", "日本語 テキスト 😀 é ﬁ ½",
    "x" * 300, "\x1ca\x1fb\x85c d　e  f\xa0 g", "\n", "In the beginning the engine of the river garden was unbelievable, 12345 times.", " ends in blanks   ",
] + ["the same text again and again"] * 3


@pytest.fixture(scope="module")
def files():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_VOCABULARY)), alignment.read_piece_model()


def overlaps(aligner, text):
    """All pairs of tokens whose byte ranges overlap, and the groups, by comparing every pair."""
    if not text:
        return None
    ids = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    parts = [[table[i] for i in x] for x, table in zip(ids, (aligner.a_bytes, aligner.b_bytes))]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return None
    spans = []
    for x, p in zip(ids, parts):
        ends = np.cumsum([len(b) for b in p]).tolist()
        spans.append(list(zip(x, [0, *ends], ends)))
    a, b = spans
    links = collections.Counter((x, y) for x, s, e in a for y, u, v in b if s < v and u < e)
    groups, low = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(x) for x, _, e in side if low < e <= cut) for side in (a, b)))
        low = cut
    return len(a), len(b), len(groups), sum(links.values()), ";".join(groups), links


def test_alignment_equals_comparing_all_pairs(spark, files):
    aligner = alignment.TokenAligner(*files)
    size = len(aligner.b_bytes)
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    aligned = alignment.aligned_tokens(docs, *files)
    got = {r.doc_id: r for r in aligned.collect()}
    assert len(got) == len(rows)
    total = collections.Counter()
    for i, text, _ in rows:
        *counts, groups, links = overlaps(aligner, text) or (0, 0, 0, 0, "", {})
        total.update(links)
        r = got[i]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links] == counts and r.groups == groups
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert {divmod(x.pair, size): x.times for x in r.links} == links
    most = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    counted = {divmod(r.pair, size): (r["count"], r.best) for r in alignment.id_pair_counts(aligned, size).collect()}
    assert counted == {(a, b): (n, n == most[b]) for (a, b), n in total.items()}


def test_galloping_search():
    rng = np.random.default_rng(0)
    for n, m in ((1, 1), (5, 900), (700, 900), (900, 5)):
        ends = np.unique(rng.integers(1, 5000, m))
        wanted = np.unique(rng.integers(1, ends[-1] + 1, n))
        assert (alignment.gallop(wanted, ends) == np.searchsorted(ends, wanted)).all()


def test_every_character_encodes_as_in_the_library():
    vocabulary = bpe.read_vocabulary()
    texts = [f"a{chr(c)}b {chr(c)}1" for c in range(0x3400) if not 0xD800 <= c < 0xE000] + [chr(c) for c in range(0xA000, 0x20000, 7) if not 0xD800 <= c < 0xE000]
    ids, bounds = bpe.PairIndexEncoder(vocabulary).encode(texts)
    want = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [w.ids for w in want]


def test_encoder_forgets_words_without_changing_results(monkeypatch):
    encoder = bpe.PairIndexEncoder(bpe.read_vocabulary())
    first = encoder.encode(["some words to remember", "and more"])[0].tolist()
    monkeypatch.setattr(bpe, "CACHE_BYTES", 0)
    assert encoder.encode(["other words"])[0].tolist()
    assert encoder.encode(["some words to remember", "and more"])[0].tolist() == first


def test_no_texts(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.aligned_tokens(none, *files)
    assert aligned.count() == 0 and alignment.id_pair_counts(aligned, 32000).count() == 0


def test_other_columns_pass_through_encoding(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, _encoded string, token_ids string")
    r = bpe.with_token_ids(docs, bpe.read_vocabulary()).first()
    assert (r.doc_id, r.text, r._encoded, len(r.token_ids)) == (1, "a b", "x", 2)
    assert bpe.with_token_ids(docs.where(F.lit(False)), bpe.read_vocabulary()).count() == 0


def test_new_words_are_split_together(monkeypatch):
    vocabulary = bpe.read_vocabulary()
    encoder = bpe.PairIndexEncoder(vocabulary)
    calls = []
    monkeypatch.setattr(encoder, "pretokens", lambda text, split=encoder.pretokens: calls.append(text) or split(text))
    texts = [f"word{i}, (é{i}) don't-{i}" for i in range(50)]
    ids, bounds = encoder.encode(texts)
    want = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [w.ids for w in want]
    assert len(calls) <= 2


def test_plain_words_with_accents_are_not_split(monkeypatch):
    vocabulary = bpe.read_vocabulary()
    encoder = bpe.PairIndexEncoder(vocabulary)
    calls = []
    monkeypatch.setattr(encoder, "pretokens", lambda text, split=encoder.pretokens: calls.append(text) or split(text))
    texts = ["Élan über naïve", "señor\u2003forêt  ŝipo ", ""]
    ids, bounds = encoder.encode(texts)
    want = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [w.ids for w in want]
    assert all(not text.strip() for text in calls)
