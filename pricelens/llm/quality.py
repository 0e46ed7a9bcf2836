"""Quality rules for documents: repetition and length limits, and divergence from the language's usual text.

A document's histogram over character classes, and that over the language's most
common words, are compared with those of all documents of the language by the
Jensen-Shannon distance.  Tables of symbols, shouted text and word salad lie far
away.  Short documents have noisy histograms, so each comparison has a least
length below which it is skipped.  Everything runs as column expressions; the
references are one small row per language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_documents
from pricelens.llm.text import SPACE_CHARS, carrying, let, space_words

#: Words in a window, a power of two.
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
#: Classes that are counted by pattern; the rest of a text is white space and other letters.
CLASSES = {"symbols": SYMBOLS, "capitals": r"\p{Lu}", "digits": "[0-9]", "marks": r"[.,;:!?()\"'\-]"}
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COMMON_WORDS = 24
#: Largest distances that pass, and fewest words for which each is looked at.  Over n words, chance
#: alone moves the character classes by up to CLASS_NOISE / sqrt(n).
MAX_CLASS_DISTANCE, CLASS_NOISE, CLASS_MIN_WORDS = 0.16, 1.0, 20
MAX_WORD_DISTANCE, WORD_MIN_WORDS = 0.29, 100
MEASURES = ("n_words", "word_chars", "n_dup_lines", "n_repeat_words", "class_counts", "n_symbols")
#: The key of documents without a language of their own.
ANY = ""


def class_counts(text: Column, word_chars: Column) -> Column:
    """Characters in each of CLASSES, white space, and all others."""
    counted = [F.regexp_count(text, F.lit(p)).cast("long") for p in CLASSES.values()]
    space = (F.length(text) - word_chars).cast("long")
    return let(F.array(*counted, space), lambda x: F.concat(x, F.array(F.length(text) - F.aggregate(x, F.lit(0).cast("long"), lambda a, n: a + n))))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at.

    n_words and word_chars (words between ASCII white space, and their
    characters), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words under 8-word windows that occur more than once),
    class_counts (characters by class) and ``_words``.  A null text counts as empty.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARS))) > 0)
    return (
        docs.withColumn("_words", space_words(full))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", let(_windows(F.col("_words")), _covered_words).cast("long"))
        .withColumn("class_counts", class_counts(full, F.col("word_chars")))
        .withColumn("n_symbols", F.col("class_counts")[0])
    )


def _windows(words: Column) -> Column:
    """The hash of each window of WINDOW words."""

    def doubled(runs: Column, width: int) -> Column:
        return let(runs, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    # Two neighbouring runs of words make one of twice the width, so no window is read word by word.
    hashes, width = words, 1
    while width < WINDOW:
        hashes, width = doubled(hashes, width), 2 * width
    last = F.size(words) - (WINDOW - 1)
    return F.when(last > 0, F.slice(hashes, F.lit(1), F.greatest(last, F.lit(0))))


def _covered_words(windows: Column) -> Column:
    """How many words lie under windows that occur more than once; null counts as none."""
    numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    covered = F.aggregate(
        let(numbered, repeated),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
    )["n"]
    # Most texts repeat no window; only the others sort theirs.
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def language_references(docs: DataFrame) -> list[dict]:
    """What text in each language usually looks like, counted over all documents.

    One entry for each language: class_share (share of each character class),
    common_words, and word_share (share of each common word among all words).
    Documents without a language count for none.
    """
    labelled = docs.where(F.col("lang") != ANY).select("lang", F.coalesce("text", F.lit("")).alias("text"))
    counts = labelled.select("lang", F.explode(space_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    # Each distinct word is classified once; white space is what the words leave of the texts.
    classified = counts.select("lang", "count", class_counts(F.col("word"), F.length("word")).alias("classes"))
    of_words = classified.groupBy("lang").agg(F.sum("count").alias("words"), F.array(*(F.sum(F.col("classes")[i] * F.col("count")) for i in range(len(CLASSES) + 2))).alias("classes"))
    sums = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).join(of_words, "lang", "left")
    # Words without a letter come last.  They are ranked, not dropped: a filter would move below the count and look at every occurrence.
    # Each partition passes on only its own most frequent words, so no language's vocabulary meets in one task.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("lettered"), F.desc("count"), "word"))
    top = counts.withColumn("lettered", F.col("word").rlike(r"\p{L}")).withColumn("rank", rank).where((F.col("rank") <= COMMON_WORDS) & F.col("lettered"))
    common = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("common"))
    rows = sums.join(common, "lang", "left").orderBy("lang").collect()
    found = []
    for r in rows:
        classes = r["classes"] or [0] * (len(CLASSES) + 2)
        classes[len(CLASSES)] = r["chars"] - sum(classes)
        found.append((r["lang"], r["words"] or 0, classes, {x["word"]: x["count"] for x in r["common"] or []}))
    return [
        {"lang": lang, "class_share": [c / max(1, sum(classes)) for c in classes], "common_words": list(common), "word_share": [n / max(1, words) for n in common.values()]}
        for lang, words, classes, common in found
    ]


def _distance(counts: Column, total: Column, shares: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of counts from reference shares.

    What the counts and the shares leave of 1 is compared as one more class.
    """

    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    both = lambda p, q: half(p, q) + half(q, p)
    add = lambda a, x: a + x
    whole = lambda shares: let(shares, lambda x: F.concat(x, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(x, F.lit(0.0), add)))))
    compared = F.zip_with(whole(F.transform(counts, lambda c: c / total)), whole(shares), both)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(compared, F.lit(0.0), add) / 2))


def with_verdict(docs: DataFrame, references: list[dict], text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the measures of `with_measures`, both distances, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than MIN_WORDS words or more than
    MAX_REPEAT_PERCENT of them in repeated windows.  It is kept if it passes those
    and lies near its language's references; a distance is null, and passes, for
    documents below its least length.  A document whose language is null or has no
    reference is compared with every language, and judged by the one with which it
    shares most common words; without any reference its distances are null.
    """
    spark = docs.sparkSession
    schema = "_lang string, _references array<struct<class_share: array<double>, common_words: array<string>, word_share: array<double>>>"
    shares = {r["lang"]: (r["class_share"], r["common_words"], r["word_share"]) for r in references}
    table = F.broadcast(spark.createDataFrame([*((k, [v]) for k, v in shares.items()), (ANY, list(shares.values()))], schema))
    common = sorted({w for r in references for w in r["common_words"]})
    kept_words = F.filter("_words", lambda w: w.isin(common)) if common else F.array().cast("array<string>")
    times = let(kept_words, lambda kept: F.transform(F.array_distinct(kept), lambda c: F.struct(c.alias("word"), F.size(F.filter(kept, lambda w: w == c)).alias("n"))))
    characters = F.aggregate("class_counts", F.lit(0).cast("long"), lambda a, x: a + x)

    def compared(reference: Column) -> Column:
        at = lambda c: F.array_position(F.col("_times")["word"], c).cast("int") - 1
        word_counts = F.transform(reference["common_words"], lambda c: F.coalesce(F.get(F.col("_times")["n"], at(c)), F.lit(0)))

        def distances(counts: Column) -> Column:
            shared = F.zip_with(counts, reference["word_share"], lambda n, share: F.least(n / F.col("n_words"), share))
            by_words = _distance(counts, F.col("n_words"), reference["word_share"])
            by_classes = _distance(F.col("class_counts"), characters, reference["class_share"])
            return F.struct((-F.aggregate(shared, F.lit(0.0), lambda a, x: a + x)).alias("shared"), by_words.alias("words"), by_classes.alias("classes"))

        return let(word_counts, distances)

    # The smallest distance would not do: it favours languages without frequent words, from which no text is far.
    nearest = F.when(F.col("n_words") >= CLASS_MIN_WORDS, F.array_min(F.transform("_references", compared)))
    def judged(rows: DataFrame) -> DataFrame:
        measured = with_measures(rows, text).withColumn("_times", times).drop("_words")
        measured = measured.withColumn("_lang", F.when(F.col(lang).isin(list(shares)), F.col(lang)).otherwise(F.lit(ANY))).join(table, "_lang")
        return (
            measured.withColumn("_nearest", nearest)
            .withColumn("class_distance", F.col("_nearest")["classes"])
            .withColumn("word_distance", F.when(F.col("n_words") >= WORD_MIN_WORDS, F.col("_nearest")["words"]))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("class_distance") <= MAX_CLASS_DISTANCE + CLASS_NOISE / F.sqrt("n_words"), F.lit(True)) & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
            .drop("_lang", "_references", "_times", "_nearest")
        )

    return carrying(docs, [text, lang], [*MEASURES, "class_distance", "word_distance", "base_failed", "kept"], judged)


def fit_documents(docs: DataFrame, references: list[dict]) -> DataFrame:
    """The documents that `with_verdict` keeps, with their own columns."""

    def fit(rows: DataFrame) -> DataFrame:
        # The optimizer would compute every measure again for a filter moved below them; below a row number it moves none.
        return with_verdict(rows, references).withColumn("_row", F.monotonically_increasing_id()).where(F.col("kept") & (F.col("_row") >= 0))

    return carrying(docs, ["text", "lang"], [], fit)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules, and whether it is fit for training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    judged = with_verdict(docs, language_references(docs))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance")
