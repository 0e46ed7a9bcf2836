"""Aligning the tokens of two tokenizers over the same text.

Both token sequences cover the same bytes, so each is a growing list of byte
offsets at which its tokens end.  The shorter list drives a *galloping
intersection* into the longer one: exponential steps bracket each offset, a binary
search finds it.  Offsets in both lists cut the tokens into groups, and the
difference between the ranks of successive offsets gives the range of longer-list
tokens that a shorter-list token overlaps.

No token of either vocabulary goes on from a word into a blank, so both token
sequences are cut there and each distinct word, with the blank before it, is aligned
once; a text's alignment is that of its words in a row.

How often two ids are linked over the whole corpus tells which id of one
vocabulary best stands for an id of the other, as needed to move embeddings or
logits between models with different tokenizers.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricelens.llm.bpe import NOT_SPACE, WORD_BYTES, byte_characters, read_vocabulary, text_blocks
from pricelens.llm.tables import read_documents
from pricelens.sources.tablestore import stage

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Text from one blank after a visible character to the next such blank.
WORD = re.sub("[NWB]", lambda m: {"N": rf"[\S{NOT_SPACE}]", "W": rf"[^\S{NOT_SPACE}]", "B": rf"[^\S {NOT_SPACE}]"}[m[0]], r"W*N+(?:BW*(?:N+|\Z))*|W+")
#: Words that are handed to the tokenizers at once.
RUN = 64
#: Bytes of aligned words that a task remembers.
CACHE_BYTES = 48 << 20
#: Every so many offsets, one is searched from afar; those between start from its place.
STRIDE = 16
#: A table of id pairs with more rows than this is joined by a shuffle instead of a broadcast.
BROADCAST_PAIRS = 2_000_000


def read_piece_model(path: str | None = None) -> bytes:
    """The piece model's bytes; tasks get them with their code, so only the driver needs the path."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each wanted offset, the rank of the first of ``ends`` that is not below it.

    Both grow; the last of ``ends`` is not below any wanted offset.
    """
    if len(wanted) > STRIDE:
        low = np.repeat(gallop(wanted[::STRIDE], ends), STRIDE)[: len(wanted)]
    else:
        low = np.zeros(len(wanted), dtype=np.int64)
    high, step, last = low.copy(), 1, len(ends) - 1
    active = np.arange(len(wanted))
    while len(active):  # exponential steps
        active = active[ends[np.minimum(high[active], last)] < wanted[active]]
        low[active] = high[active] + 1
        high[active] += step
        step *= 2
    np.minimum(high, last, out=high)
    active = np.flatnonzero(low < high)
    while len(active):  # binary search
        middle = (low[active] + high[active]) // 2
        below = ends[middle] < wanted[active]
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
        active = active[low[active] < high[active]]
    return low


class TokenAligner:
    """Encodes words with both tokenizers, aligns their tokens and remembers the result."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte_of = {c: bytes([i]) for i, c in enumerate(byte_characters())}
        spec = json.loads(byte_vocabulary)
        vocab = spec["model"]["vocab"]
        self.a_bytes = np.full(max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1, b"", dtype=object)
        for token, i in vocab.items():
            self.a_bytes[i] = b"".join(byte_of.get(c, c.encode()) for c in token)
        b_ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i).replace("\u2581", " ") for i in b_ids]
        self.b_bytes = np.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in zip(b_ids, pieces)], dtype=object)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table)), dtype=np.int64) for table in (self.a_bytes, self.b_bytes))
        self.blank = self.b.piece_to_id("\u2581")
        # Texts stay whole if a piece has blanks anywhere but in front.
        apart = not any(" " in p.lstrip(" ") for p in pieces)
        self.words = re.compile(WORD if apart else r"(?s).+").findall
        # "a1,a2|b1;a3|b2": an id is followed by one of three marks.
        self.marked = np.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"], dtype=object)
        self.codes = len(self.a_bytes) * len(self.b_bytes)
        self.forget()

    def forget(self) -> None:
        """Drop remembered words."""
        self.index: dict[str, int] = defaultdict(itertools.count().__next__)
        self.held = 0
        #: Per word: tokens of A and B, groups, links, and whether the tokens spell the word.
        self.counts = np.empty((0, 5), dtype=np.int64)
        self.groups = np.empty(0, dtype=object)
        self.links = np.empty(0, dtype=np.int64)
        self.link_starts = np.empty(0, dtype=np.int64)

    def _encode(self, runs: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of A and B for each run of words, which starts with a blank, and whether both spell it."""
        a = [e.ids for e in self.a.encode_batch_fast(runs, add_special_tokens=False)]
        # B puts a blank before any input but an empty one.
        b = [ids or [self.blank] for ids in self.b.encode([r[1:] for r in runs], num_threads=1)]
        spelled = (b"".join(self.a_bytes[x].tolist()) == r.encode() == b"".join(self.b_bytes[y].tolist()) for x, y, r in zip(a, b, runs))
        return a, b, np.fromiter(spelled, dtype=bool, count=len(runs))

    def _learn(self, words: list[str]) -> None:
        """Align words that are not yet known."""
        # Both libraries encode words in a row as they do each alone, but for white space at the end of a text.
        closing = [i + 1 for i, w in enumerate(words) if w[-1].isspace()]
        cuts = sorted({*range(0, len(words), RUN), *closing, len(words)})
        runs = ["".join(words[x:y]) for x, y in itertools.pairwise(cuts)]
        *encoded, spelled = self._encode(runs)
        fits = np.ones(len(words), dtype=bool)
        for run in np.flatnonzero(~spelled).tolist():
            x, y = cuts[run : run + 2]
            *alone, fits[x:y] = self._encode(words[x:y])
            for ids, of_words in zip(encoded, alone):
                ids[run] = [i for i, fit in zip(of_words, fits[x:y]) if fit for i in i]
        a, b = (np.fromiter(itertools.chain.from_iterable(ids), dtype=np.int64) for ids in encoded)
        # Words follow each other, so offsets grow over all of them, and each word ends in both lists.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        sizes = np.fromiter((len(w) if w.isascii() else len(w.encode()) for w in words), dtype=np.int64, count=len(words))
        word_ends = np.cumsum(sizes * fits)
        n_a, n_b = (np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0) for ends in (a_ends, b_ends))
        a_drives = len(a) <= len(b)
        driving, other = (a_ends, b_ends) if a_drives else (b_ends, a_ends)
        at = gallop(driving, other)
        common = other[at] == driving
        other_common = np.zeros(len(other), dtype=bool)
        other_common[at[common]] = True
        first = np.concatenate(([0], at[:-1] + common[:-1]))[: len(at)]
        reach = at - first + 1
        # One link for each overlapping pair.
        x = np.repeat(np.arange(len(driving)), reach)
        y = np.arange(len(x)) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(first, reach)
        links = (a[x] * len(self.b_bytes) + b[y]) if a_drives else (a[y] * len(self.b_bytes) + b[x])
        word_of = np.repeat(np.arange(len(words)), n_a if a_drives else n_b)
        n_groups = np.bincount(word_of[common], minlength=len(words))
        n_links = np.bincount(word_of, weights=reach, minlength=len(words)).astype(np.int64)
        groups = self._groups(a, b, *((common, other_common) if a_drives else (other_common, common)), n_a + n_b)
        self.link_starts = np.concatenate((self.link_starts, np.cumsum(n_links) - n_links + len(self.links)))
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, n_groups, n_links, fits), axis=1)))
        self.groups = np.concatenate((self.groups, np.array([*groups, None], dtype=object)[:-1]))
        self.links = np.concatenate((self.links, links))
        self.held += sum(map(len, groups)) + int(sizes.sum()) + links.nbytes + WORD_BYTES * len(words)

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each word as decimal ids, each closed by ``;``.  a_last and b_last mark the last token of each group."""
        a_stop, b_stop = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        b_start = np.concatenate(([0], b_stop))
        marked = np.empty(len(a) + len(b), dtype=object)
        marked[np.arange(len(a)) + b_start[np.cumsum(a_last) - a_last]] = self.marked[3 * a + a_last]
        if len(b):
            marked[np.arange(len(b)) + a_stop[np.cumsum(b_last) - b_last]] = self.marked[3 * b + 2 * b_last]
        marked, ends = marked.tolist(), np.cumsum(sizes).tolist()
        return ["".join(marked[x:y]) for x, y in zip([0, *ends], ends)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its numbers of A tokens, B tokens, groups and links, and its groups; then all id pairs linked
        in each text, how often they are, and the bounds of each text's pairs."""
        if self.held > CACHE_BYTES:
            self.forget()
        known = len(self.index)
        split = [self.words(f" {t}") if t else [] for t in texts]
        at = np.fromiter(map(self.index.__getitem__, itertools.chain.from_iterable(split)), dtype=np.int64)
        if len(self.index) > known:
            self._learn(list(itertools.islice(self.index, known, None)))
        sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        del split
        text_of = np.repeat(np.arange(len(texts)), sizes)
        spelled = np.bincount(text_of, weights=1 - self.counts[at, 4], minlength=len(texts)) == 0
        kept = spelled[text_of]
        at, text_of, sizes = at[kept], text_of[kept], sizes * spelled
        counts = np.stack([np.bincount(text_of, weights=self.counts[at, c], minlength=len(texts)) for c in range(4)], axis=1).astype(np.int64)
        groups, ends = self.groups[at].tolist(), np.cumsum(sizes).tolist()
        groups = ["".join(groups[x:y])[:-1] for x, y in zip([0, *ends], ends)]
        n_links = self.counts[at, 3]
        places = np.arange(n_links.sum()) + np.repeat(self.link_starts[at] - np.cumsum(n_links) + n_links, n_links)
        pairs, times = np.unique(np.repeat(text_of, n_links) * self.codes + self.links[places], return_counts=True)
        return counts, groups, pairs % self.codes, times, np.searchsorted(pairs, np.arange(len(texts) + 1) * self.codes)


@functools.lru_cache(maxsize=1)
def aligner_of(byte_vocabulary: str, piece_model: bytes) -> TokenAligner:
    """One aligner for each Python worker."""
    return TokenAligner(byte_vocabulary, piece_model)


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, key: str = "doc_id", text: str = "text", with_groups: bool = True) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a piece model (B) over each text.

    A encodes a space and the text; B, which adds that space itself, the text.
    Returns one row per input row: ``key``; n_a, n_b, n_groups and n_links, the
    numbers of tokens, groups and overlapping token pairs; groups_sha256, the digest
    of the groups written as ``a1,a2|b1;a3|b2``; links, how often each id pair is
    linked in the text, with pair = A id * size of B + B id; and, unless
    ``with_groups`` is false, the groups themselves.

    A null or empty text, and one that either tokenizer changes, has no tokens:
    zeros, no links and an empty ``groups_sha256``.  Repeated rows stay repeated.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    added = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair: long, times: int>>"
    schema = T.StructType([rows.schema["key"], *T.StructType.fromDDL(added + ", groups string" * with_groups)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(byte_vocabulary, piece_model)
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                counts, groups, pairs, times, bounds = aligner.align(block)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                links = pa.StructArray.from_arrays([pa.array(pairs, pa.int64()), pa.array(times, pa.int32())], ["pair", "times"])
                columns = [batch.column(0).slice(first, len(block)), *(pa.array(c, pa.int64()) for c in counts.T)]
                columns += [pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(groups, pa.string())] * with_groups, schema.names)

    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def id_pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each id pair is linked over all texts: pair, count, and whether no A id is linked more often to that B id."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair") % b_size)
    counts = stage(aligned.sparkSession, counts, "pair-counts")
    # At most one row for each id of B.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers line up, and how usual its links are in the whole corpus."""
    piece_model = read_piece_model()
    b_size = SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    aligned = aligned_tokens(read_documents(spark, data_dir), vocabulary, piece_model, with_groups=False)
    aligned = stage(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = stage(spark, id_pair_counts(aligned, b_size), "id-pairs")
    pairs = F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs
    usual = aligned.select("row", F.inline("links")).join(pairs, "pair").groupBy("row")
    usual = usual.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(usual, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
