"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within MAX_BITS bits agree on all but MAX_BITS of any blocks
that they are split into (the pigeonhole principle).  So every choice of the
other blocks is a join key, and only fingerprints that share a key are compared.
Equal fingerprints are merged first, so groups of copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricelens.llm.bpe import text_blocks
from pricelens.llm.components import connected
from pricelens.llm.tables import read_documents
from pricelens.llm.text import carrying
from pricelens.sources.tablestore import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fewest and most blocks.  With 16 blocks a key leaves 16 bits open, so no group of distinct fingerprints
#: that share it is larger than 65,536; larger groups by other keys are split by these.
BLOCKS, FINE_BLOCKS = 6, 16
MAX_GROUP = 65_536


def simhash(text: bytes, shingle_words: int) -> int:
    """Bit i is 1 if it is set in over half the XXH64 hashes of the text's word shingles."""
    words = text.lower().split()  # for bytes: A-Z, and ASCII white space
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    cuts = zip(starts[:last].tolist(), ends[-last:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in cuts), dtype=np.uint64, count=last)
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, last, 65_536):
        set_bits += np.unpackbits(hashes[i : i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > last, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the SimHash of the text as a long; 0 for a null text or one without words."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [simhash(t.encode(), shingle_words) for _, block in text_blocks(texts) for t in block]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprints(text))


def _keys(fingerprint: Column, blocks: int, max_bits: int) -> Column:
    """One key for each choice of max_bits blocks to leave out: the mask of the other blocks, and their bits."""
    bounds = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    kept = (sum(choice) for choice in combinations(masks, blocks - max_bits))
    signed = [str(m - (1 << 64) if m >> 63 else m) for m in kept]
    choices = F.split(F.lit(",".join(signed)), ",").cast("array<bigint>")  # folded into a constant
    return F.explode(F.transform(choices, lambda mask: F.struct(mask.alias("mask"), fingerprint.bitwiseAND(mask).alias("bits"))))


def near_links(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a group which a chain of near ones connects.

    Each found fingerprint looks only at those not yet reached, so a dense group
    costs about one comparison for each member, and n members give below n links.
    """
    rest, links = group, []  # of 64-bit integers
    while len(rest) > 1:
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            at = found.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            links += [(int(at), int(x)) for x in rest[near]]
            found += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (a, b) between ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Values must be distinct.  The links join the same values as all near pairs
    would, without listing every pair.  Members of groups above ``max_group`` are
    compared by finer keys, whose groups are bounded.
    """

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(groups: pa.Array) -> pa.Array:
        found = []
        for i in range(len(groups)):
            found.append([{"a": a, "b": b} for a, b in near_links(groups[i].values.to_numpy(), max_bits)])
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    def compared(keyed: DataFrame) -> DataFrame:
        groups = keyed.groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("group")).where(F.size("group") > 1)
        return groups.select(F.explode(links("group")).alias("link")).select("link.a", "link.b")

    keyed = nodes.select("fingerprint", _keys(F.col("fingerprint"), blocks, max_bits).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > max_group).select("key")
    if large.isEmpty():
        return compared(keyed).distinct()
    crowded = keyed.join(large, "key", "left_semi").select("fingerprint").distinct()
    fine = crowded.select("fingerprint", _keys(F.col("fingerprint"), FINE_BLOCKS, max_bits).alias("key"))
    return compared(keyed.join(large, "key", "left_anti")).union(compared(fine)).distinct()


def blocks_for(fingerprints: int, max_bits: int = MAX_BITS) -> int:
    """Fewest blocks whose keys have at least as many values as there are fingerprints, so that chance rarely groups them."""
    return next((b for b in range(BLOCKS, FINE_BLOCKS) if 2 ** (64 * (b - max_bits) // b) >= fingerprints), FINE_BLOCKS)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for each row.

    component_id is the smallest key that a chain of fingerprints reaches, each
    within ``max_bits`` bits of the next; a document without near duplicates has
    its own.  Texts without words have fingerprint 0 and are linked like others.
    Repeated rows give repeated rows; keys may be null and then count for nothing.
    """
    spark = docs.sparkSession
    prints = stage(spark, with_fingerprint(docs.select(key, "text"), shingle_words).select(key, "fingerprint"), "fingerprints")
    nodes = stage(spark, prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    reached = connected(fingerprint_links(nodes, max_bits, blocks_for(nodes.count(), max_bits)))
    rooted = nodes.join(reached.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest document in its group of near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id.

    Documents that share an id, or have none, are told apart by their text; repeated
    ones give one row.
    """

    def first_of_each(rows: DataFrame) -> DataFrame:
        content = F.xxhash64("text")
        keyed = rows.withColumn("_key", F.struct(F.coalesce("doc_id", content).alias("id"), content.alias("content")))
        groups = near_duplicate_groups(keyed, "_key", shingle_words, max_bits)
        first = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
        return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"])

    return carrying(docs, ["doc_id", "text"], [], first_of_each)
