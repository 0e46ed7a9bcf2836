"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Each task encodes the distinct words of its rows together.  A *pair occurrence
index* maps every mergeable pair to all its positions in those words; the active
merge ranks are applied in ascending order, each to all its positions at once,
and only the lists of the neighbouring pairs are updated.  Merge files list a
token before any merge that uses it, so a merge never activates a lower rank.

The vocabulary file is the JSON of the ``tokenizers`` library: a BPE model with
a word-end suffix, a normaliser, and a split pattern that keeps its matches.
Strings of added tokens inside a text become those tokens, as in the library.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from pricelens.llm.tables import read_documents
from pricelens.llm.text import carrying

VOCABULARY = "word_bpe_49k.json"
#: Bytes of text that a task encodes together, and of words that it remembers between such blocks.
BLOCK_BYTES = 2 << 20
CACHE_BYTES = 96 << 20
#: What a remembered word takes besides its characters and ids: its entries in the index and in two arrays.
WORD_BYTES = 200
#: Separators for Python's str.split() that the vocabulary's white-space class leaves out.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(rf"[^\S{NOT_SPACE}]+")
#: Words of lower-case letters that every Unicode version has as letters.
LATIN_WORD = re.compile("[a-z\xdf-\xf6\xf8-\u017f]+")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; tasks get it with their code, so only the driver needs the path."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of values numbered by ``at``, joined, and the bounds of each run in the result."""
    runs = sizes[at]
    bounds = np.concatenate(([0], np.cumsum(runs)))
    return values[np.arange(bounds[-1]) + np.repeat(starts[at] - bounds[:-1], runs)], bounds


def _each(test: Callable[[str], object], texts: Iterable[str], count: int | None = None) -> np.ndarray:
    """Whether each text passes the test."""
    return np.fromiter(map(bool, map(test, texts)), dtype=bool, count=len(texts) if count is None else count)


class PairIndexEncoder:
    """Encodes words by the pair occurrence index and remembers their ids."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, self.added)) or "(?!)")
        self.normalize = Tokenizer.from_str(vocabulary).normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern += "| "
        self.ascii_pretokens = regex.compile(pattern).findall
        # Other text is split by the library itself: its tables of letters are of another Unicode version.
        self.split = Split(Regex(pattern), behavior="removed", invert=True).pre_tokenize_str
        self.token_text = np.empty(max([*vocab.values(), *self.added.values()]) + 1, dtype=object)
        for text, i in [*vocab.items(), *self.added.items()]:
            self.token_text[i] = text
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in characters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = [vocab[a] for a, _ in merges]
        self.right = [vocab[b] for _, b in merges]
        self.merged = [vocab[a + b] for a, b in merges]
        self.width = len(self.token_text)
        keys = np.array(self.left, dtype=np.int64) * self.width + np.array(self.right)
        self.rank_of_key = np.argsort(keys)
        self.keys = np.append(keys[self.rank_of_key], np.iinfo(np.int64).max)
        self.forget()

    def forget(self) -> None:
        """Drop remembered words."""
        self.index: dict[str, int] = defaultdict(itertools.count().__next__)
        self.held = 0
        self.ids = np.empty(0, dtype=np.int32)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)

    def pretokens(self, text: str) -> list[str]:
        """The words of normalised text, and each blank."""
        return self.ascii_pretokens(text) if text.isascii() else [word for word, _ in self.split(text)]

    def _note(self, index: list[list[np.ndarray] | None], keys: np.ndarray, at: np.ndarray) -> None:
        """Add the positions of mergeable pairs to the index, by rank."""
        found = np.searchsorted(self.keys, keys)
        known = self.keys[found] == keys
        if not known.any():
            return
        ranks, at = self.rank_of_key[found[known]], at[known]
        if len(ranks) > 1:
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for a, b, r in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
            if index[r] is None:
                index[r] = [at[a:b]]
            else:
                index[r].append(at[a:b])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and the number of ids of each."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        n, ends = len(raw), np.cumsum(lengths)
        token = np.append(self.inner[raw], -1)
        token[ends - 1] = self.final[raw[ends - 1]]
        # Position n stands for "no neighbour": its token is -1, which no pair holds.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - lengths] = n
        index: list[list[np.ndarray] | None] = [None] * len(self.merged)
        self._note(index, token[:-1] * self.width + token[after[:-1]], np.arange(n))
        for rank in range(len(index)):
            if index[rank] is None:
                continue
            a, b, new = self.left[rank], self.right[rank], self.merged[rank]
            at = index[rank][0] if len(index[rank]) == 1 else np.concatenate(index[rank])
            index[rank] = None
            if a == b:
                at = np.unique(at)
            behind = after[at]
            valid = (token[at] == a) & (token[behind] == b)
            at, behind = at[valid], behind[valid]
            if a == b and len(at):
                keep, taken = [], -1
                for i, (x, y) in enumerate(zip(at.tolist(), behind.tolist())):
                    if x != taken:  # of overlapping pairs the leftmost merges
                        keep.append(i)
                        taken = y
                at, behind = at[keep], behind[keep]
            if not len(at):
                continue
            token[at], token[behind] = new, -1
            far = after[behind]
            after[at] = far
            before[far] = at
            near = before[at]
            self._note(index, np.concatenate((token[near] * self.width + new, new * self.width + token[far])), np.concatenate((near, at)))
        alive = token[:-1] >= 0
        total = np.concatenate(([0], np.cumsum(alive)))
        return token[:-1][alive].astype(np.int32), total[ends] - total[ends - lengths]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks of text without white space that are not yet known."""
        # Chunks that are one word, those split by either pattern, and those with added tokens.
        special = [i for i, c in enumerate(chunks) if "<|" in c and self.added_pattern.search(c)]
        texts = list(map(str.lower, chunks))
        marked = np.zeros(len(chunks), dtype=bool)
        marked[special] = True
        wide = np.flatnonzero(~_each(str.isascii, chunks) & ~marked).tolist()
        if wide:
            for i, text in zip(wide, self.normalize(" ".join(map(chunks.__getitem__, wide))).split(" ")):
                texts[i] = text or texts[i]
        ascii_only = _each(str.isascii, texts)
        one_word = _each(str.isalpha, texts) & ~marked
        unsure = np.flatnonzero(one_word & ~ascii_only)
        one_word[unsure] = _each(LATIN_WORD.fullmatch, map(texts.__getitem__, unsure.tolist()), len(unsure))
        whole, narrow, other = (np.flatnonzero(x).tolist() for x in (one_word, ascii_only & ~one_word & ~marked, ~ascii_only & ~one_word & ~marked))
        distinct: dict[str, int] = defaultdict(itertools.count().__next__)
        added: dict[int, int] = {}
        words = [np.fromiter(map(distinct.__getitem__, map(texts.__getitem__, whole)), dtype=np.int64, count=len(whole))]
        counts = [np.ones(len(whole), dtype=np.int64)]
        for group in (narrow, other):
            if group:
                # All chunks of a group are split in one call; a blank stands between two of them.
                parts = self.pretokens(" ".join(map(texts.__getitem__, group)))
                at = np.fromiter(map(distinct.__getitem__, parts), dtype=np.int64, count=len(parts))
                blank = at == distinct[" "]
                words.append(at[~blank])
                counts.append(np.diff(np.flatnonzero(np.concatenate(([True], blank, [True])))) - 1)
        for i in special:
            parts, last = [], 0
            for m in self.added_pattern.finditer(chunks[i]):
                parts += self._normal_pretokens(chunks[i][last : m.start()])
                parts.append(m[0])
                added[distinct[m[0]]] = self.added[m[0]]
                last = m.end()
            parts += self._normal_pretokens(chunks[i][last:])
            words.append(np.array([distinct[p] for p in parts], dtype=np.int64))
            counts.append(np.array([len(parts)]))
        if not distinct:
            distinct["!"]  # an empty chunk alone: nothing refers to this word
        ids, sizes = self.encode_words(list(distinct))
        starts = np.cumsum(sizes) - sizes
        for word, i in added.items():
            ids[starts[word]], sizes[word] = i, 1
        ids, ends = _gather(ids, starts, sizes, np.concatenate(words))
        ends = ends[np.concatenate(([0], np.cumsum(np.concatenate(counts))))]
        place = np.argsort(np.array([*whole, *narrow, *other, *special], dtype=np.int64))
        self.starts = np.concatenate((self.starts, ends[:-1][place] + len(self.ids)))
        self.sizes = np.concatenate((self.sizes, np.diff(ends)[place]))
        self.ids = np.concatenate((self.ids, ids))
        self.held += sum(map(len, chunks)) + WORD_BYTES * len(chunks) + ids.nbytes

    def _normal_pretokens(self, text: str) -> list[str]:
        return self.pretokens(self.normalize(text))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the offset at which each text starts (and the last ends)."""
        if self.held > CACHE_BYTES:
            self.forget()
        known = len(self.index)
        if any(c in t for t in texts for c in NOT_SPACE):
            split = pa.array([SPACES.sub(" ", t).strip(" ").split(" ") for t in texts], pa.large_list(pa.large_string()))
        else:
            split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        # Only the distinct chunks of these texts are looked up.
        chunks = split.flatten().dictionary_encode()
        words = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)))
        del split
        at = np.fromiter(map(self.index.__getitem__, chunks.dictionary.to_numpy(zero_copy_only=False)), dtype=np.int64, count=len(chunks.dictionary))
        if len(self.index) > known:
            self._learn(list(itertools.islice(self.index, known, None)))
        ids, ends = _gather(self.ids, self.starts, self.sizes, at[chunks.indices.to_numpy()])
        return ids, ends[words]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings joined by spaces, as the library decodes a vocabulary that names no decoder."""
        return " ".join(self.token_text[ids].tolist())


@functools.lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> PairIndexEncoder:
    """One encoder for each Python worker."""
    return PairIndexEncoder(vocabulary)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about ``block_bytes`` (or one longer text), each with its first row; null counts as empty."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + block_bytes)))
        yield first, [t or "" for t in texts.slice(first, last - first).to_pylist()]
        first = last


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded_text``, the ids decoded again.

    ``vocabulary`` is the text of the vocabulary file.  A null text counts as
    empty and gets no ids.  Other columns pass through; existing columns of the
    two names are replaced.  Rows are independent, so repeated rows and ties
    need no rule.  Results leave a task block by block, so its memory does not
    depend on how many rows arrive together.
    """

    def encode(rows: DataFrame) -> DataFrame:
        schema = T.StructType([*rows.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())])

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = encoder_of(vocabulary)
            for batch in batches:
                for first, block in text_blocks(batch.column(text)):
                    ids, bounds = encoder.encode(block)
                    decoded = [encoder.decode(ids[a:b]) for a, b in itertools.pairwise(bounds.tolist())]
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, len(block)).columns, lists, pa.array(decoded, pa.string())], schema.names)

        return rows.mapInArrow(encoded, schema)

    return carrying(docs, [text], ["token_ids", "decoded_text"], encode)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text they decode to.

    Two runs, or two tokenizer versions, agree exactly when these digests do.
    """
    docs = with_token_ids(read_documents(spark, data_dir).select("doc_id", "text"), read_vocabulary())
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
