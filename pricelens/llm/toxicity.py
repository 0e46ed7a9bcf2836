"""Toxic passages in documents, and how likely a document is toxic.

Words, and word beginnings for languages that inflect and compound, get log-odds
of toxic against clean text under an informative Dirichlet prior.  One scan finds
every passage whose total can't be raised by making it longer or shorter.  The
best total among n random words follows an extreme-value distribution with
location ln(n) / lambda, so totals are put on that scale before a logistic curve,
fitted to labelled documents that the word scores have not seen, turns them into
probabilities.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.bpe import text_blocks
from pricelens.llm.splits import bounded_sample, held_out
from pricelens.llm.tables import read_documents, read_labels
from pricelens.llm.text import carrying
from pricelens.sources.tablestore import stage

#: Labelled documents to learn from at most.
MAX_TRAINING_DOCS = 20_000
#: Lengths of word beginnings that are scored; the longest known one counts.
PREFIXES = (7, 6, 5, 4)
#: Weight of the prior in words, and least significance and log-odds of a scored word.
PRIOR_WORDS = 1000.0
MIN_Z, MIN_LOG_ODDS = 4.0, 2.0
#: Share of the labelled documents that the calibration is fitted to.
CALIBRATION = 0.3
#: Scores that a task remembers.
KNOWN_WORDS = 1_000_000
WORDS = re.compile(r"\w+")


class WordScores(dict):
    """Scores of words seen so far: that of the word, else of its longest known beginning, else 0."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float:
        keys = (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n))
        self[word] = score = next((self.scores[k] for k in keys if k in self.scores), 0.0)
        return score


@dataclass
class ToxicityModel:
    """scores: log-odds of words and (with a trailing *) beginnings; other: that of all other words; rate: lambda; curve: logistic weights."""

    scores: dict[str, float]
    other: float = -0.02
    rate: float = 1.0
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self.known: WordScores | None = None

    def passages(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        """All maximal-scoring passages (score, first word, word after the last), and the number of words."""
        words = WORDS.findall(text.lower())
        if self.known is None or len(self.known) > KNOWN_WORDS:
            self.known = WordScores(self.scores)
        scores = np.fromiter(map(self.known.__getitem__, words), dtype=float, count=len(words))
        return maximal_segments(scores, self.other), len(words)

    def evidence(self, found: list[tuple[float, int, int]], n: int) -> tuple[float, float]:
        """The best of a text's passages on the extreme-value scale, and the sum of all that exceed what chance gives among n words."""
        if not found:
            return -math.log(n + 1), 0.0
        scaled = [self.rate * s - math.log(n) for s, _, _ in found]
        return max(scaled), math.log1p(sum(s for s in scaled if s > 0))

    def probability(self, found: list[tuple[float, int, int]], n: int) -> float:
        """How likely a text of n words with these passages is toxic."""
        a, b, c = self.curve
        best, total = self.evidence(found, n)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, a * best + b * total + c))))


def maximal_segments(scores: np.ndarray, other: float) -> list[tuple[float, int, int]]:
    """Every maximal-scoring segment, in linear time; a score of 0 stands for ``other``, which is negative.

    Only scored words start or end a segment, so the scan visits these alone.  Each
    kept segment knows the running total before and after it; a new one absorbs
    those to its left that lower its total.
    """
    at = np.flatnonzero(scores)
    if not len(at):
        return []
    after = np.cumsum(scores[at]) + other * (at + 1 - np.arange(1, len(at) + 1))
    before = after - scores[at]
    found: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, end, index of the last one that starts lower
    for low, high, i in zip(before.tolist(), after.tolist(), at.tolist()):
        first, end = i, i + 1
        if high <= low:
            continue
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, end, j))
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
    return [(high - low, first, end) for low, high, first, end, _ in found]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How often each word and beginning occurs in toxic and in clean documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = (Counter(), Counter())
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for first, block in text_blocks(batch.column("text")):
                for i, text in enumerate(block, first):
                    totals[toxic[i]].update(WORDS.findall(text.lower()))
        for label, words in enumerate(totals):
            starts: Counter = Counter()
            for word, n in words.items():
                for size in PREFIXES:
                    if len(word) >= size:
                        starts[f"{word[:size]}*"] += n
            for part in itertools.batched(itertools.chain(words.items(), starts.items()), 100_000):
                keys, counts = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([label] * len(keys)), pa.array(counts)], ["word", "toxic", "n"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, n long")
    return counted.groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))


def _rate(shares: np.ndarray, scores: np.ndarray) -> float:
    """The positive lambda for which clean words satisfy sum(share * exp(lambda * score)) = 1."""
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        total = float(shares @ np.exp(np.minimum(middle * scores, 700.0)))
        low, high = (middle, high) if total < 1 else (low, middle)
    return max(low, 1e-3)


def _background(labelled: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """The log-odds of all words without a score, and lambda for the scores of clean text."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model.scores)
        totals: Counter = Counter()
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for first, block in text_blocks(batch.column("text")):
                for i, text in enumerate(block, first):
                    totals.update((toxic[i], round(known[w], 1)) for w in WORDS.findall(text.lower()))
        keys = list(totals)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.float64()), pa.array(totals.values(), pa.int64())], ["toxic", "score", "n"])

    counted = labelled.select("text", "toxic").mapInArrow(tally, "toxic long, score double, n long").groupBy("toxic", "score").agg(F.sum("n").alias("n")).toPandas()
    clean, bad = counted[counted["toxic"] == 0], counted[counted["toxic"] == 1]
    share = lambda rows: (rows.loc[rows["score"] == 0, "n"].sum() + 1) / (rows["n"].sum() + 2)
    other = min(-0.001, math.log(share(bad) / share(clean)))
    return other, _rate(clean["n"].to_numpy() / clean["n"].sum(), clean["score"].where(clean["score"] != 0, other).to_numpy())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-2] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
    return tuple(w.tolist())


def train(labelled: DataFrame, most: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from about ``most`` rows with doc_id, text and toxic (0 or 1); rows with a null are left out."""
    rows = bounded_sample(labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()), most)
    calibrates = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("calibration")), F.lit(1000)) < int(1000 * CALIBRATION)
    counts = _word_counts(rows.where(~calibrates))
    words = counts.where(~F.col("word").endswith("*")).agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = (float(n or 0) for n in words)
    if not toxic or not clean:
        return ToxicityModel({}, curve=(0.0, 0.0, -1.0))
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / (toxic + clean) + 0.5
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (toxic + PRIOR_WORDS - in_toxic)) - F.log(in_clean / (clean + PRIOR_WORDS - in_clean))
    scored = counts.where("toxic > 1").select("word", "clean", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"))
    known = scored.where((F.col("z") >= MIN_Z) & (F.col("odds") >= MIN_LOG_ODDS)).toPandas()
    model = ToxicityModel(dict(zip(known["word"], known["odds"])))
    # What is scored in running text: each word once, by the entry that its score comes from.
    model.other, model.rate = _background(rows.where(~calibrates), model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [model.evidence(*model.passages(t)) for _, block in text_blocks(batch.column("text")) for t in block]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs]), pa.array([p[1] for p in pairs]), batch.column("toxic").cast(pa.int64())], ["best", "total", "toxic"])

    seen = rows.where(calibrates).select("text", "toxic").mapInArrow(evidence, "best double, total double, toxic long").toPandas()
    model.curve = _logistic(seen[["best", "total"]].to_numpy(), seen["toxic"].to_numpy()) if len(seen) else (1.0, 0.0, 0.0)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages``: score, first word and end word of each passage beyond chance.

    A null text counts as empty; texts without a scored word get a low score.
    Other columns pass through; existing columns of the two names are replaced.
    """

    @F.arrow_udf("struct<toxicity: double, passages: array<struct<score: double, first: int, end: int>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passage = pa.struct([("score", pa.float64()), ("first", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            rows = []
            for _, block in text_blocks(texts):
                for text in block:
                    found, n = model.passages(text)
                    beyond = [{"score": s, "first": a, "end": b} for s, a, b in found if model.rate * s > math.log(n)]
                    rows.append({"toxicity": model.probability(found, n), "passages": beyond})
            yield pa.array(rows, pa.struct([("toxicity", pa.float64()), ("passages", pa.list_(passage))]))

    fields = {"toxicity": "toxicity", "toxic_passages": "passages"}
    added = lambda rows: rows.withColumn("_scored", score(text)).withColumns({c: F.col("_scored")[f] for c, f in fields.items()})
    return carrying(docs, [text], list(fields), added)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learnt from labelled documents that are not held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_labels(spark, data_dir).where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    # The few labelled texts to learn from are chosen first, and read once for all steps of the training.
    sample = docs.join(F.broadcast(bounded_sample(labels, MAX_TRAINING_DOCS)), "doc_id")
    model = train(stage(spark, sample, "labelled-texts"))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
