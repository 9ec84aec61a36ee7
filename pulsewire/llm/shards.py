"""Asking the whole corpus about names: which hashes also occur elsewhere, and how often.

Documents are dealt into *shards* of a few megabytes by a hash of their identifier. A task
holding a shard sends the hashes it wants to ask about, packed into one binary value for each
*bucket* (a range of hash values); the task of a bucket sees every shard's hashes of that
range and answers each shard with one packed value, in the order asked. A shard asks about
each hash once, so however common a hash is, its bucket gets it at most once from a shard.

The text itself crosses the network once: every pass groups the same repartitioned frame, and
Spark reuses that exchange within a query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.hashing import return_freed_memory

SHARD_BYTES = 4_000_000
BUCKET_BYTES = 16_000_000
COPY = -1  # in notes: the bucket that marks later copies of a text


@dataclass
class Shards:
    """``rows``: shard, id, text. ``copies``: id, first (the least id of the same text) of each
    later copy. ``bits``: how many leading bits of a hash name its bucket. ``count``: of shards. ``rounds``: of answers, at most."""
    rows: DataFrame
    copies: DataFrame
    bits: int
    count: int
    rounds: int = 3

    def notes(self, *answers: DataFrame) -> DataFrame:
        """What is sent to the shards: the later copies they hold, and one or more rounds of answers."""
        out = self.copies.select(_shard("id", self.count).alias("shard"), F.lit(COPY).alias("bucket"),
                                 F.col("id").alias("copy"), F.lit(None).cast("binary").alias("payload"))
        for k, a in enumerate(answers):
            out = out.unionByName(a.select("shard", (F.col("bucket") + F.lit(k << self.bits)).alias("bucket"),
                                           F.lit(None).cast("bigint").alias("copy"), "payload"))
        return out

    def visit(self, notes: DataFrame, function, schema: str, copies: bool = False) -> DataFrame:
        """Run ``function(shard, ids, texts, answers)`` on each shard; it returns a pyarrow Table.

        ``ids`` and ``texts`` hold the first document of each distinct text, by ascending id;
        ``answers`` those of each round, in the order of the names asked about. With ``copies`` all documents are given, and as
        a last argument which of them are later copies."""
        bits, rounds = self.bits, self.rounds

        def one(key, left: pa.Table, right: pa.Table) -> pa.Table:
            buckets = right["bucket"].to_numpy()
            payloads = sorted((b, p) for b, p in zip(buckets.tolist(), right["payload"].to_pylist()) if b != COPY)
            answers = [np.frombuffer(b"".join(p for b, p in payloads if b >> bits == k), np.uint8) for k in range(rounds)]
            ids = left["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            if (ids[order[1:]] == ids[order[:-1]]).any():
                texts = left["text"].to_pylist()
                order = np.array(sorted(range(len(ids)), key=lambda k: (ids[k], texts[k])))
                order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
            later = np.isin(ids[order], right["copy"].filter(pa.array(buckets == COPY)).to_numpy())
            if not copies:
                order = order[~later]
            texts = left["text"].combine_chunks().cast(pa.large_string()).take(pa.array(order))
            return function(key[0].as_py(), ids[order], texts, answers, *[later] * copies)

        return self.rows.groupBy("shard").cogroup(notes.groupBy("shard")).applyInArrow(one, schema)


def _shard(column, count: int):
    return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")


def text_shards(docs: DataFrame, id_col: str, text_col: str) -> Shards:
    """Deal documents into shards and find the copies of equal texts.

    A null text is empty. Rows without an id are left out; an id that occurs more than once stands
    for one document, with the least of its texts."""
    slim = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
                       ).where("id is not null")
    size = slim.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    count = -(-size // SHARD_BYTES)
    bits = max(0, int(size // BUCKET_BYTES).bit_length())
    named = slim.select("id", F.md5("text").alias("name"))
    firsts = named.groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = named.join(firsts, "name").where("id <> first").groupBy("id").agg(F.min("first").alias("first"))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // 4))
    rows = slim.select(_shard("id", count).alias("shard"), "id", "text").repartition(tasks, "shard")
    return Shards(rows, copies, bits, count)


def ask(shard: int, names: np.ndarray, bits: int, width: type, extra) -> pa.Table:
    """Packed questions about ``names``, which are in the order of their buckets.

    Each bucket that they touch gets a row. ``width`` is the unsigned type that keeps the bits
    after the bucket's; ``extra(a, b)`` gives more bytes to send with the names from a to b."""
    bucket = bucket_of(names, bits)
    kept = ((names << np.uint64(bits)) >> np.uint64(64 - 8 * np.dtype(width).itemsize)).astype(width)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(names))[:len(cuts)]
    return pa.table({
        "bucket": pa.array(bucket[cuts], pa.int32()), "shard": pa.array(np.full(len(cuts), shard), pa.int32()),
        "names": pa.array([kept[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        "extra": pa.array([extra(a, b) for a, b in zip(cuts, ends)], pa.binary()),
    })


def bucket_of(names: np.ndarray, bits: int) -> np.ndarray:
    return (names >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(names), np.int64)


QUESTION = "bucket int, shard int, names binary, extra binary"
ANSWER = "shard int, bucket int, payload binary"


def answer(questions: DataFrame, function, width: type) -> DataFrame:
    """Each bucket's answers: ``function(names, extras)`` gets all names asked there, and the
    extra bytes of each shard; it returns one byte for each name."""
    def one(table: pa.Table) -> pa.Table:
        return_freed_memory()
        names = [np.frombuffer(x, width) for x in table["names"].to_pylist()]
        values = function(np.concatenate(names), table["extra"].to_pylist()).astype(np.uint8)
        ends = np.cumsum([len(x) for x in names])
        return pa.table({"shard": table["shard"], "bucket": table["bucket"],
                         "payload": pa.array([values[b - len(x):b].tobytes() for b, x in zip(ends, names)], pa.binary())})

    return questions.groupBy("bucket").applyInArrow(one, ANSWER)


def count_all(names: np.ndarray, extras: list[bytes]) -> np.ndarray:
    """For ``answer``: how often each name occurs, up to 255. Extras: the shards' own counts."""
    _, back = np.unique(names, return_inverse=True)
    counts = np.frombuffer(b"".join(extras), np.uint32)
    return np.minimum(np.bincount(back, weights=counts)[back], 255)
