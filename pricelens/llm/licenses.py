"""License notices in text, by a positional index of rare template words.

Each template keeps only its two rarest words, by their document frequency in the
corpus, with their positions; common words thus propose nothing.  A file's words are looked up in that index; every
hit proposes a place for the template (word position less template position).
Places on which enough rare words agree are verified with the template's
mandatory phrases.  Only the few hits of a file are compared, so files without a
license word cost one pass over their words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import read_documents
from pricelens.llm.text import ascii_lower, carrying, let

#: Everything but digits, ASCII lower-case letters and characters outside ASCII separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words that the index holds of a template.
RARE_WORDS = 2


@dataclass(frozen=True)
class Template:
    """A notice, its license, and phrases that must stand at their place in it (none: the whole notice)."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


#: Short phrases that name a license; every place of these is reported.
BASE_TEMPLATES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Published notices that also identify their license.
MORE_TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("use this file except in compliance with the license",)),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", ("redistribute it and or modify it", "gnu general public license")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use in source and binary forms",)),
    Template("cc-by-nc", "creative commons attribution noncommercial", ()),
)
TEMPLATES = BASE_TEMPLATES + MORE_TEMPLATES


def license_words(text: Column) -> Column:
    """The words in which templates are written; null gives none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text") -> dict[str, int]:
    """In how many documents each template word occurs: at most one row per template word."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    found = F.array_distinct(F.filter(license_words(F.col(text)), lambda w: w.isin(vocabulary)))
    counted = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted}


def rare_word_index(frequencies: dict[str, int], templates: tuple[Template, ...] = TEMPLATES) -> list[tuple[str, int, int]]:
    """Postings (word, template number, position) of each template's rarest words."""
    postings = []
    for number, template in enumerate(templates):
        words = template.text.split()
        rare = sorted(range(len(words)), key=lambda i: (frequencies[words[i]], i))[:RARE_WORDS]
        postings += [(words[i], number, i) for i in sorted(rare)]
    return postings


def with_license_places(docs: DataFrame, frequencies: dict[str, int], templates: tuple[Template, ...] = TEMPLATES, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``license_places``: start (in words), template, label and score of each notice found.

    score is the share of the template's indexed words that stand at their place;
    at least half must.  Places come in order of start and template.  A null or
    empty text has no words and no places.  Other columns pass through, and
    existing columns of the two names are replaced.
    """
    postings = rare_word_index(frequencies, templates)
    index = F.array(*(F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(i).alias("at")) for w, t, i in postings))
    rare = sorted({w for w, _, _ in postings})
    indexed = F.array(*(F.lit(sum(p[1] == t for p in postings)) for t in range(len(templates))))
    labels = F.array(*(F.lit(t.label) for t in templates))
    phrases = []
    for number, template in enumerate(templates):
        for phrase in template.phrases or (template.text,):
            before = f" {template.text} ".index(f" {phrase} ")
            phrases.append((number, template.text[:before].count(" "), phrase.split()))

    def places(words: Column) -> Column:
        numbered = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i")))
        hits = F.filter(numbered, lambda x: x["word"].isin(rare))
        # A proposed place as one number, so that repeats are found by hashing.
        proposed = lambda x: F.transform(F.filter(index, lambda p: p["word"] == x["word"]), lambda p: (x["i"] - p["at"]).cast("long") * len(templates) + p["template"])
        places = F.array_distinct(F.flatten(F.transform(hits, proposed)))
        return F.transform(F.filter(places, lambda x: x >= 0), lambda x: scored(words, F.floor(x / len(templates)).cast("int"), (x % len(templates)).cast("int")))

    def scored(words: Column, start: Column, template: Column) -> Column:
        standing = F.size(F.filter(index, lambda p: (p["template"] == template) & F.coalesce(F.get(words, start + p["at"]) == p["word"], F.lit(False))))
        return F.struct(start.alias("start"), template.alias("template"), F.get(labels, template).alias("label"), (standing / F.get(indexed, template)).alias("score"))

    def verified(words: Column, place: Column) -> Column:
        ok = place["score"] >= 0.5
        for number, at, phrase in phrases:
            stands = F.slice(words, place["start"] + at + 1, len(phrase)) == F.array(*map(F.lit, phrase))
            ok = ok & ((place["template"] != number) | stands)
        return ok

    found = let(F.col("_words"), lambda words: F.array_sort(F.filter(places(words), lambda x: verified(words, x))))
    added = {"n_words": F.size("_words").cast("long"), "license_places": found}
    return carrying(docs, [text], list(added), lambda rows: rows.withColumn("_words", license_words(F.col(text))).withColumns(added))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where license notices stand in it, and which licenses they name."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_license_places(docs, word_frequencies(docs)).drop("text")
    base = F.filter("license_places", lambda x: x["template"] < len(BASE_TEMPLATES))
    named = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform("_base", lambda x: x["start"].cast("long"))
    return found.withColumn("_base", base).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        named(F.col("_base")).alias("base_labels"),
        named(F.col("license_places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("license_places", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
