"""Packing documents into fixed-length training sequences by best fit over a length histogram.

Only the number of pieces of each length is gathered: at most ``capacity`` numbers, whatever
the size of the corpus. Best fit, longest first, then runs over these counts and yields a plan
of *runs*: so many pieces of a length go into so many sequences, from a given place on. Each
piece finds its slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import stored
from pulsewire.llm.tokens import batch_tokenizer, vocabulary

CAPACITY, END_ID = 1024, 2
RANK_BUCKETS = 1024  # the pieces of one length are ranked in so many independent parts
RUN = "length bigint, first_rank bigint, pieces bigint, each bigint, first_sequence bigint, place bigint"


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan the packing of ``counts[length]`` pieces into sequences of ``capacity`` tokens.

    A run (length, first_rank, pieces, each, first_sequence, place) puts ``each`` pieces into one
    sequence after another, side by side from ``place`` on."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: groups of (first sequence, how many)
    sizes: list[int] = []  # the keys of room, ascending
    runs, sequences = [], 0

    def put(free, first, n):
        if n and free:
            if free not in room:
                room[free] = []
                insort(sizes, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                free = sizes[k]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], sizes[k]
            else:
                free, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(free // length, left)
            used = min(n, left // each)
            runs.append((length, rank, used * each, each, first, capacity - free))
            put(free - each * length, first, used)
            put(free, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return runs


def cut_texts(batches: Iterable[pa.RecordBatch], path: str, capacity: int, end_id: int,
              fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """The pieces of the texts of each batch, a few texts at a time. ``fields``: the columns wanted, ``ids`` being the last."""
    def pieces(doc_ids, texts):
        rows = []
        for i, ids in zip(doc_ids, texts):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                rows.append((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b].astype(np.int32))[:len(fields)])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    tokenizer = batch_tokenizer(path)
    for batch in batches:
        doc_ids = iter(batch["id"].to_pylist())
        for texts in tokenizer.encode_parts(batch["text"]):
            yield pieces(islice(doc_ids, len(texts)), texts)


def tokenized_pieces(docs: DataFrame, id_col: str, text_col: str, path: str, capacity: int, end_id: int,
                     keep_ids: bool) -> DataFrame:
    """Each document's token ids with ``end_id`` after them, cut where they exceed ``capacity``."""
    fields = {id_col: pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
              "ids_crc32": pa.int64()} | ({"ids": pa.list_(pa.int32())} if keep_ids else {})
    schema = f"`{id_col}` bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(lambda batches: cut_texts(batches, path, capacity, end_id, fields), schema + ", ids array<int>" * keep_ids))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``tokenizer``: path of a byte-level BPE file for the tokenizers library. A document is its ids
    and ``end_id``; only longer ones are cut, and then the first piece may be short. Null and empty
    texts are just ``end_id``. Rows with a null or repeated id are packed like any other.

    Returns for each piece ``id_col``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence; with
    ``keep_ids`` also the ``ids``."""
    path = tokenizer or vocabulary("byte_bpe_50k.json")
    pieces = stored(tokenized_pieces(docs, id_col, text_col, path, capacity, end_id, keep_ids)
                    .withColumn("part", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(RANK_BUCKETS))), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(best_fit(histogram, capacity), RUN)

    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(id_col, "piece"))
    ranked = (pieces.withColumn("own", own).join(before.drop("n"), ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("own") - 1))
    at = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(runs), "length").where((at >= 0) & (at < F.col("pieces")))
            .select(id_col, "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + at % F.col("each") * F.col("length")).alias("offset"), *["ids"] * keep_ids))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
