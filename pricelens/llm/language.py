"""Languages of documents, also of those that mix several.

Each language is a distribution over character trigrams.  A document is seen as a
mixture of languages, whose proportions expectation-maximisation finds.
Languages join the mixture one by one, as long as the likelihood gains more than
a penalty for each; the largest proportion names the document's language.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.bpe import text_blocks
from pricelens.llm.splits import balanced_sample, held_out
from pricelens.llm.tables import read_documents
from pricelens.llm.text import carrying

UNKNOWN = "und"
#: Trigrams are counted by hash, in this many bins.
BINS = 1 << 15
#: Documents to learn from at most, and languages that a task counts at once.
MAX_TRAINING_DOCS = 20_000
COUNTED_LANGUAGES = 200
ROUNDS = 12
#: Gain in log likelihood per trigram that another language must bring.
PENALTY = 0.02
SMOOTHING = 0.5


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def trigram_bins(text: str) -> np.ndarray:
    """The bins of the text's trigrams, in order; all but letters count as one space, and trigrams without a letter in the middle are left out."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, dtype=np.int64)
    points = np.concatenate(([32], np.where(letter, points, 32), [32])).astype(np.uint32)
    mixed = points[:-2] * np.uint32(2654435761) + points[1:-1] * np.uint32(2246822519) + points[2:] * np.uint32(3266489917)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(17))[letter].astype(np.int64)


def train(docs: DataFrame, most: int = MAX_TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram distributions (bins by languages), from about ``most`` rows with text and lang.

    Every language gets the same share of the rows, or all of its own if it has fewer.
    """

    def listed(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bin", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BINS, dtype=np.int64))
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for first, block in text_blocks(batch.column("text")):
                for i, text in enumerate(block, first):
                    if len(totals) == COUNTED_LANGUAGES and languages[i] not in totals:
                        yield from listed(totals)
                        totals.clear()
                    totals[languages[i]] += np.bincount(trigram_bins(text), minlength=BINS)
        yield from listed(totals)

    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = balanced_sample(labelled, most, "lang")
    counted = sample.select("lang", "text").mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    totals = np.full((BINS, len(languages)), SMOOTHING)
    np.add.at(totals, (counted["bin"].to_numpy(dtype=np.int64), np.searchsorted(languages, counted["lang"])), counted["n"].to_numpy())
    return languages, totals / totals.sum(axis=0)


def mixture(counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the distributions ``shares`` (trigrams by languages) in a document, and its log likelihood."""
    weights = np.full(shares.shape[1], 1 / shares.shape[1])
    total = counts.sum()
    for _ in range(ROUNDS):
        weights = weights * ((counts / (shares @ weights)) @ shares) / total
    return weights, float(counts @ np.log(shares @ weights))


def language_set(bins: np.ndarray, model: np.ndarray, log_model: np.ndarray) -> dict[int, float]:
    """The languages of a text and their proportions."""
    counts = np.bincount(bins)
    at = np.flatnonzero(counts)
    counts = counts[at].astype(float)
    alone = counts @ log_model[at]
    best = int(np.argmax(alone))
    found, likelihood, shares = {best: 1.0}, alone[best], model[at]
    while len(found) < len(alone):
        # The next candidate is the language that most helps where those so far explain the text worst.
        known = shares[:, list(found)] @ np.array(list(found.values()))
        gain = counts @ np.log(0.9 * known[:, None] + 0.1 * shares)
        gain[list(found)] = -np.inf
        tried = [*found, int(np.argmax(gain))]
        if gain[tried[-1]] <= likelihood:
            break
        weights, more = mixture(counts, shares[:, tried])
        if more - likelihood <= PENALTY * len(bins):
            break
        found, likelihood = dict(zip(tried, weights.tolist())), more
    return found


def with_language(docs: DataFrame, languages: list[str], model: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the predicted language and its proportion, and ``lang_mix``, all languages found.

    A null text, or one without a letter, is UNKNOWN with score 0.  Ties go to the
    language that comes first by name.  Other columns pass through; existing
    columns of these names are replaced.
    """
    model32 = model.astype(np.float32)

    @F.arrow_udf("struct<lang: string, score: double, mix: array<string>>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shares = model32.astype(float)
        logs = np.log(shares) if len(languages) else shares
        for texts in batches:
            rows = []
            for _, block in text_blocks(texts):
                for text in block:
                    bins = trigram_bins(text)
                    if not len(bins) or not languages:
                        rows.append({"lang": UNKNOWN, "score": 0.0, "mix": []})
                        continue
                    found = sorted(language_set(bins, shares, logs).items(), key=lambda x: (-x[1], x[0]))
                    rows.append({"lang": languages[found[0][0]], "score": min(1.0, found[0][1]), "mix": [languages[i] for i, _ in found]})
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("mix", pa.list_(pa.string()))]))

    fields = {"lang_pred": "lang", "lang_score": "score", "lang_mix": "mix"}
    added = lambda rows: rows.withColumn("_found", predict(text)).withColumns({c: F.col("_found")[f] for c, f in fields.items()})
    return carrying(docs, [text], list(fields), added)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language that its text alone suggests, learnt from documents that are not held out."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    languages, model = train(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), languages, model).select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
