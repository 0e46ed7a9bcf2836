"""Finding credentials in text with a trigram index over the rules' own trigrams.

Every rule is a regular expression.  From it follow strings of which each match must
contain one, and from these a Boolean trigram query: all trigrams of one of them.
The index holds one bit vector per document, in which bit t tells whether the
document is in the posting list of trigram t; intersecting posting lists is an
AND of bits, in place, so no text moves.  Only candidates are verified with the
expression.  Rules without a mandatory trigram scan every text.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.required import required_strings
from pricelens.llm.tables import read_documents
from pricelens.llm.text import ascii_lower, carrying, let


@dataclass(frozen=True)
class Rule:
    """A kind of credential.

    Matches of ``pattern`` are taken leftmost first without overlap; those in which
    ``keep`` is not found are dropped.
    """

    kind: str
    pattern: str
    keep: str


#: The kinds that every report counts.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", "."),
    Rule("hex", "[0-9a-f]{24,}", "."),
)
#: Further kinds: published formats of private keys and of signed, hosting and chat tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", "."),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", "."),
    Rule("hosting_token", "gh[po]_[A-Za-z0-9]{36,}", "."),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}", "."),
)
RULES = BASE_RULES + MORE_RULES
REDACTED = "[redacted]"
#: Bits of a number that hold postings.
WORD_BITS = 63
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _trigrams(text: str) -> list[str]:
    return [text[i : i + 3] for i in range(len(text) - 2)]


def trigram_query(rule: Rule) -> list[list[str]]:
    """The rule's mandatory trigrams: any of the lists, each with all its trigrams.  Empty: scan fully."""
    return [_trigrams(x) for x in required_strings(rule.pattern)]


def trigram_postings(text: Column, vocabulary: list[str]) -> Column:
    """The document's bits in the posting lists of the trigrams, WORD_BITS to a number."""
    numbers = []
    for part in batched(vocabulary, WORD_BITS):
        bits = (F.when(F.contains(text, F.lit(t)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, t in enumerate(part))
        numbers.append(reduce(Column.bitwiseOR, bits))
    return F.array(*numbers) if numbers else F.array().cast("array<bigint>")


def _in_all(trigrams: list[str], vocabulary: list[str]) -> Column:
    """Whether the document is in the posting lists of all these trigrams."""
    masks: dict[int, int] = defaultdict(int)
    for t in trigrams:
        number, bit = divmod(vocabulary.index(t), WORD_BITS)
        masks[number] |= 1 << bit
    return reduce(and_, (F.col("_postings")[n].bitwiseAND(F.lit(m)) == m for n, m in masks.items()))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans (start, rank, end, kind) of the rule's matches, in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    # The text before each match: with it, lengths add up to positions.
    gaps = F.split(text, rule.pattern)

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gaps"])
        end = start + F.length(x["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["found"].rlike(rule.keep), F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    pairs = let(found, lambda m: F.zip_with(m, F.slice(gaps, 1, F.size(m)), lambda m, g: F.struct(m.alias("found"), g.alias("gaps"))))
    return F.aggregate(pairs, first, step)["spans"]


def with_secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``secret_spans``: start, rank, end and kind of each match, by start, then by the order of the rules.

    Positions count code points and ends are exclusive.  Spans of one rule never
    overlap; those of different rules may.  A null or empty text has none.  Other
    columns pass through, and an existing column of that name is replaced.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    queries = {r.kind: trigram_query(r) for r in rules}
    vocabulary = sorted({t for q in queries.values() for part in q for t in part})
    parts = []
    for rank, rule in enumerate(rules):
        candidate = full.rlike(rule.pattern)
        if queries[rule.kind]:
            candidate = reduce(or_, (_in_all(part, vocabulary) for part in queries[rule.kind])) & candidate
        parts.append(F.when(candidate, _matches(full, rule, rank)).otherwise(F.array().cast(SPANS)))

    def scan(rows: DataFrame) -> DataFrame:
        indexed = rows.withColumn("_postings", trigram_postings(ascii_lower(full), vocabulary))
        return indexed.withColumn("secret_spans", F.array_sort(F.concat(*parts)))

    return carrying(docs, [text], ["secret_spans"], scan)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by REDACTED."""

    def step(a: Column, x: Column) -> Column:
        skipped = F.concat(a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]), F.lit(REDACTED))
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), F.when(x["start"] >= a["at"], skipped).otherwise(a["out"]).alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many credentials of each base kind it holds, and where all credentials lie."""
    found = with_secret_spans(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    kinds = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("secret_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secret_spans", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
