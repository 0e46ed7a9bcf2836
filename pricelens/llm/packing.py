"""Packing documents into fixed-length training sequences with little padding.

Documents are tokenised, closed with an end token and cut at the capacity.  The
pieces are packed *shortest pack first over the length histogram*: lengths are
placed longest first, each into the packs with the most room left, and only the
counts of equal packs are updated.  The plan thus depends on the histogram, at
most one row per length, and not on the number of documents.  It is then joined
back to the pieces by length and rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.bpe import BLOCK_BYTES, encoder_of, read_vocabulary, text_blocks
from pricelens.llm.tables import read_documents
from pricelens.llm.text import carrying
from pricelens.sources.tablestore import stage

CAPACITY = 2048
END_ID = 1
#: A plan with more rows than this is joined by a shuffle instead of a broadcast.
BROADCAST_SLOTS = 200_000
#: Bytes of text that a task encodes together where it returns no ids: the more, the fewer words are encoded again.
LARGE_BLOCK_BYTES = 8 << 20


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Tokenise each document and cut it into pieces of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens (ids of the document, with the end id), ids_crc32 (a
    checksum over the ids as little-endian unsigned 32-bit numbers) and, unless
    ``with_ids`` is false, ids.  A null or empty text is one piece that holds
    the end id.  Repeated rows each give their own pieces.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        for batch in batches:
            for first, block in text_blocks(batch.column("text"), BLOCK_BYTES if with_ids else LARGE_BLOCK_BYTES):
                ids, bounds = encoder.encode(block)
                ids = np.insert(ids, bounds[1:], end_id)
                tokens = np.diff(bounds) + 1
                count = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(block)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
                length = np.minimum(capacity, tokens[doc] - start)
                ends = np.concatenate(([0], np.cumsum(length)))
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                columns = [batch.column("doc_id").take(pa.array(doc + first)), start, length, tokens[doc], crc]
                columns = [pa.array(c, pa.int64()) if not isinstance(c, pa.Array) else c for c in columns]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``histogram[length]`` pieces of each length.

    Returns slots (length, first_rank, count, first_sequence, offset): the piece
    of that length with rank first_rank + i lies in sequence first_sequence + i
    at that offset, for i below count.
    """
    slots = []
    packs: list[tuple[int, int, int]] = []  # (-room, first sequence, count) of equal packs, most room first
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, first, count = heapq.heappop(packs)
                used = min(left, count)
                slots.append((length, rank, used, first, capacity + room))
                if used < count:
                    heapq.heappush(packs, (room, first + used, count - used))
                if room + length < 0:
                    heapq.heappush(packs, (room + length, first, used))
                rank, left = rank + used, left - used
                continue
            # No open pack has room: new packs take as many pieces each as fit.
            each = min(capacity // length, left)
            count = left // each
            for i in range(each):
                slots.append((length, rank, count, sequences, i * length))
                rank += count
            if each * length < capacity:
                heapq.heappush(packs, (each * length - capacity, sequences, count))
            sequences, left = sequences + count, left - each * count
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Sequences are gapless from offset 0.  Pieces of equal length are ranked by
    their position in a staged copy of the input, so ties and repeated rows have
    a place of their own, and a lost executor changes nothing.  An empty input
    gives an empty result; other columns pass through, and existing columns of
    the two names are replaced.
    """
    return carrying(pieces, ["length"], ["sequence_id", "offset"], lambda rows: _placed(rows, capacity))


def _placed(pieces: DataFrame, capacity: int) -> DataFrame:
    spark = pieces.sparkSession
    rows = stage(spark, pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # A rank within one written partition, plus the pieces of that length in earlier ones: no length is gathered in one task.
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    counts = rows.groupBy("length", "_part").count()
    before = counts.withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).drop("count")
    histogram = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pack_histogram(histogram, capacity)
    plan = spark.createDataFrame(slots, "length long, _first_rank long, _count long, _first_sequence long, offset long")
    plan = F.broadcast(plan) if len(slots) <= BROADCAST_SLOTS else plan
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1).join(before, ["length", "_part"])
    rank = F.col("_rank") + F.col("_before")
    placed = ranked.withColumn("_rank", rank).join(plan, "length").where("_rank >= _first_rank and _rank < _first_rank + _count")
    return placed.withColumn("sequence_id", F.col("_first_sequence") + F.col("_rank") - F.col("_first_rank"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    return pack_pieces(token_pieces(read_documents(spark, data_dir), read_vocabulary(), with_ids=False))
