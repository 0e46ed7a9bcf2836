"""Finding test items in training texts with a distributed positional inverted index.

The index holds the *postings* of every training word: the places at which it
stands.  It is cut into shards of a few megabytes of text, so no word's postings
grow with the corpus and no task holds more than a shard.  It is written once and
then serves any number of item sets.

A phrase is searched from its rarest word.  That word's postings, moved by its place
in the item, propose where the item may lie; the postings of its neighbours, moved
alike, are intersected with them, word by word outwards.  What remains are exact
phrases.  Where the rarest words around such a place stand close to where they
should, but the phrase doesn't, the text is a *near* match, such as a reworded item.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.bpe import text_blocks
from pricelens.llm.tables import read_benchmark, read_documents
from pricelens.sources.tablestore import stage

#: Words of a phrase; an item with fewer words is one phrase.
WINDOW = 10
#: A near match holds the rarest word and so many more, each at most SLOP places from where it should stand.
COMPANIONS = 3
SLOP = 3
#: Empty places between the texts of a shard, so that no match crosses from one to the next.
GAP = WINDOW + SLOP
#: Items are searched in sets of about so many words; a task holds one set.
SET_WORDS = 2_000_000
#: Places that are compared at a time.
CHUNK = 1_000_000
#: ASCII characters outside words become blanks, capitals small letters.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
MATCHES = "shard long, place int, item int, exact boolean, start int, end int"


def split_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split()


def positional_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all words of all texts: shard, word, n, postings, texts.

    postings are the n places of the word in the shard, growing.  One more row for
    each shard has no word: its postings are the places at which texts start, and
    ``texts`` lists their ``key`` and number of words.  A null text has no words;
    repeated rows are separate texts.  The index is written to the shared folder.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)
                split = [split_words(t) for t in block]
                sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
                words = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(split)), dtype=np.int32, count=sizes.sum())
                del split
                starts = np.cumsum(sizes + GAP) - sizes
                places = np.arange(len(words)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                postings = places[np.argsort(words, kind="stable")].astype(np.int32)
                counts = np.bincount(words, minlength=len(numbers))
                listed = pa.StructArray.from_arrays([batch.column(0).slice(first, len(block)), pa.array(sizes)], ["key", "n_words"])
                bounds = np.concatenate(([0], np.cumsum(counts), [len(words) + len(starts)])).astype(np.int32)
                columns = [
                    pa.array(np.full(len(counts) + 1, next(shards))),
                    pa.array([*numbers, None], pa.binary()).cast(pa.string()),
                    pa.array(np.append(counts, len(starts)), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate((postings, starts.astype(np.int32))))),
                    pa.ListArray.from_arrays(pa.array([0] * (len(counts) + 1) + [len(block)], pa.int32()), listed),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "word", "n", "postings", "texts"])

    schema = f"shard long, word string, n int, postings array<int>, texts array<struct<key: {key_type}, n_words: long>>"
    return stage(docs.sparkSession, rows.mapInArrow(index, schema), "positional-index")


def indexed_texts(index: DataFrame) -> DataFrame:
    """The texts of an index: shard, place (their number in the shard), key, n_words."""
    texts = index.where("word is null").select("shard", F.posexplode("texts").alias("place", "t"))
    return texts.select("shard", "place", "t.key", "t.n_words")


@dataclass(frozen=True)
class ItemSet:
    """Items as word numbers, one after the other, each followed by a -1, and the places to search from."""

    words: dict[str, int]
    #: Word number at each place, and the item that it belongs to.
    at: np.ndarray
    item: np.ndarray
    #: Words that a phrase of this item has.
    window: np.ndarray
    #: Places that are the rarest of some phrase, and for each its rare companions, as distances (0: none).
    anchors: np.ndarray
    companions: np.ndarray


def item_set(items: list[list[str]], frequency: dict[str, int]) -> ItemSet:
    """Choose the rarest word of every phrase, the leftmost of equally rare ones."""
    words: dict[str, int] = defaultdict(itertools.count().__next__)
    at, item, anchors, companions = [], [], [], []
    for i, text in enumerate(items):
        first, rank = len(at), [(frequency.get(w, 0), k) for k, w in enumerate(text)]
        for p in sorted({min(rank[k : k + WINDOW])[1] for k in range(max(1, len(text) - WINDOW + 1))}):
            near = sorted(rank[max(0, p - WINDOW + 1) : p] + rank[p + 1 : p + WINDOW])[:COMPANIONS]
            anchors.append(first + p)
            companions.append([k - p for _, k in near] if len(near) == COMPANIONS else [0] * COMPANIONS)
        at += [*map(words.__getitem__, text), -1]
        item += [i] * (len(text) + 1)
    lengths = np.array([min(WINDOW, len(t)) for t in items], dtype=np.int32)
    return ItemSet(dict(words), np.array(at, np.int32), np.array(item, np.int32), lengths, np.array(anchors, np.int64), np.array(companions, np.int64).reshape(-1, COMPANIONS))


def search_shard(shard: pa.Table, items: ItemSet) -> Iterator[tuple[np.ndarray, ...]]:
    """Matches in a shard: number of the text, item, whether exact, and the words covered (from the text's first, end exclusive)."""
    names, lists = shard.column("word").to_pylist(), shard.column("postings").combine_chunks()
    starts = lists[names.index(None)].values.to_numpy()
    known = [(items.words[w], i) for i, w in enumerate(names) if w in items.words]
    if not known:
        return
    number, rows = np.array(known).T
    postings = lists.take(pa.array(rows)).flatten().to_numpy()
    sizes = np.zeros(len(items.words), dtype=np.int64)
    sizes[number] = shard.column("n").to_numpy()[rows]
    first = np.zeros(len(items.words), dtype=np.int64)
    first[number] = np.cumsum(sizes[number]) - sizes[number]
    # The postings by place: a moved list is intersected with another by looking its places up.
    word_at = np.full(int(max(postings.max(), starts.max())) + 2 * GAP, -2, dtype=np.int32)
    word_at[postings] = np.repeat(number, sizes[number])
    proposed = sizes[items.at[items.anchors]]
    cuts = np.searchsorted(np.cumsum(proposed), np.arange(0, proposed.sum() + CHUNK, CHUNK))
    for x, y in itertools.pairwise(np.unique([*cuts, len(proposed)]).tolist()):
        anchor = np.repeat(np.arange(x, y), proposed[x:y])
        if not len(anchor):
            continue
        there = items.anchors[anchor]
        offsets = np.arange(len(anchor)) - np.repeat(np.cumsum(proposed[x:y]) - proposed[x:y], proposed[x:y])
        here = postings[first[items.at[there]] + offsets].astype(np.int64)
        reach = []
        for side in (1, -1):
            far = np.zeros(len(here), dtype=np.int64)
            active = np.arange(len(here))
            for step in range(1, WINDOW):
                wanted = items.at[np.maximum(there[active] + side * step, -1)]  # the last place holds no word
                active = active[(wanted >= 0) & (word_at[here[active] + side * step] == wanted)]
                if not len(active):
                    break
                far[active] = step
            reach.append(far)
        right, left = reach
        exact = left + right >= items.window[items.item[there]] - 1
        near = ~exact & (items.companions[anchor, 0] != 0)
        low, high = np.zeros(len(here), dtype=np.int64), np.zeros(len(here), dtype=np.int64)
        for c in range(COMPANIONS):
            at = np.flatnonzero(near)
            distance = items.companions[anchor[at], c]
            wanted, found = items.at[there[at] + distance], np.zeros(len(at), dtype=bool)
            for slip in sorted(range(-SLOP, SLOP + 1), key=abs):
                moved = distance + slip
                hit = ~found & (moved != 0) & (word_at[here[at] + moved] == wanted)
                found |= hit
                low[at[hit]] = np.minimum(low[at[hit]], moved[hit])
                high[at[hit]] = np.maximum(high[at[hit]], moved[hit])
            near[at[~found]] = False
        low, high = np.where(exact, -left, low), np.where(exact, right, high)
        hits = np.flatnonzero(exact | near)
        text = np.searchsorted(starts, here[hits], side="right") - 1
        begin = here[hits] - starts[text]
        yield text, items.item[there[hits]], exact[hits], begin + low[hits], begin + high[hits] + 1


def _searcher(items: Broadcast) -> Callable[[pa.Table], pa.Table]:
    def search(shard: pa.Table) -> pa.Table:
        parts = list(search_shard(shard, items.value)) or [(np.empty(0, dtype=np.int64),) * 5]
        text, item, exact, start, end = map(np.concatenate, zip(*parts))
        columns = [np.full(len(text), shard.column("shard")[0].as_py()), *(x.astype(np.int32) for x in (text, item)), exact.astype(bool), *(x.astype(np.int32) for x in (start, end))]
        return pa.Table.from_arrays(list(map(pa.array, columns)), ["shard", "place", "item", "exact", "start", "end"])

    return search


def find_items(index: DataFrame, benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Find the items' phrases in an index: shard, place, item (``key``), exact, start, end.

    Each row is a stretch of words of a text, end exclusive.  In an exact one every
    phrase of WINDOW successive words of the item stands as in the item; a near one
    is no such phrase, but holds its rarest word and the COMPANIONS next rarest within
    WINDOW - 1 words of it, each at most SLOP places from where it should be.
    Stretches of an item may overlap.  Items without words, and null ones, match
    nothing; repeated items match alike.
    """
    spark = index.sparkSession
    items = benchmark.select(F.col(key).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # A word takes two characters at least.
    sets = 1 + size // (2 * SET_WORDS)
    found = []
    for k in range(sets):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == k).collect()
        split = [(r["item"], [w.decode() for w in split_words(r["text"])]) for r in rows]
        split = [(i, words) for i, words in split if words]
        if not split:
            continue
        vocabulary = spark.createDataFrame([(w,) for w in {w for _, words in split for w in words}], "word string")
        totals = index.select("word", "n").join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.sum("n").alias("n")).collect()
        wanted = spark.sparkContext.broadcast(item_set([words for _, words in split], {r["word"]: r["n"] for r in totals}))
        # Only postings of the items' words move; shards are of one size, and so are the groups.
        needed = index.join(F.broadcast(vocabulary.withColumn("asked", F.lit(True))), "word", "left").where("asked or word is null")
        matches = needed.select("shard", "word", "n", "postings").groupBy("shard").applyInArrow(_searcher(wanted), MATCHES)
        names = F.broadcast(spark.createDataFrame([(n, i) for n, (i, _) in enumerate(split)], f"item int, id {items.schema['item'].dataType.simpleString()}"))
        matches = matches.join(names, "item").select("shard", "place", F.col("id").alias("item"), "exact", "start", "end")
        found.append(matches)
    if not found:
        return spark.createDataFrame([], f"shard long, place int, item {items.schema['item'].dataType.simpleString()}, exact boolean, start int, end int")
    return reduce(DataFrame.union, found)


def words_covered(stretches: Column) -> Column:
    """Number of words in any of the (start, end) stretches."""

    def add(a: Column, x: Column) -> Column:
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), (a["n"] + F.greatest(x["end"] - F.greatest(a["at"], x["start"]), F.lit(0))).alias("n"))

    return F.aggregate(F.array_sort(stretches), F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")), add, lambda a: a["n"].cast("long"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in phrases of test items, and of how many items; also items it nearly holds."""
    index = positional_index(read_documents(spark, data_dir))
    matches = find_items(index, read_benchmark(spark, data_dir))
    exact = lambda c: F.when(F.col("exact"), c)
    found = matches.groupBy("shard", "place").agg(
        F.collect_list(exact(F.struct("start", "end"))).alias("stretches"),
        F.collect_set(exact(F.col("item").cast("string"))).alias("items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item").cast("string"))).alias("near"),
    )
    texts = indexed_texts(index).join(found, ["shard", "place"], "left")
    n_hit = F.coalesce(words_covered(F.col("stretches")), F.lit(0).cast("long"))
    count = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    return texts.select(
        F.col("key").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        count(F.col("items")).alias("n_items"),
        F.sha2(F.coalesce(F.array_join(F.array_sort("items"), ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        count(F.array_except("near", "items")).alias("n_near_items"),
    )
