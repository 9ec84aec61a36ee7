"""Removal of repeated passages, by suffix sorting over a difference cover.

A passage is repeated when a string of ``LENGTH`` bytes also starts earlier: in a document with
a smaller id, or further up in the same one. Suffixes are only ever compared over that length,
so the recursion of the difference-cover algorithm ends after one level:

1. *Sample.* Positions whose remainder modulo 57 lies in a perfect difference set are sampled:
   8 of 57. For any two equal strings, wherever they start, some sampled position falls at the
   same place in both.
2. *Name the samples.* Each is named by the hash of its next 44 bytes, put together from the
   names of smaller blocks. Sorting the names tells which occur more than once.
3. *Recurse on names.* A repeated sample gets a longer name, of the 156 bytes that hold every
   string with this sample in its first 57 bytes. Where that name occurs earlier, all those
   strings are repeats. This settles the inside of long passages.
4. *Merge the remaining suffixes.* The other strings near a repeated sample, sampled or not, are
   named by all of their ``LENGTH`` bytes.
5. *Compare neighbours.* In sorted order equal names stand side by side; all but the earliest
   are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.hashing import prefix_sums, slices, span, utf8
from pulsewire.llm.shards import QUESTION, answer, ask, bucket_of, count_all, text_shards

LENGTH = 100
PERIOD = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])  # each difference modulo 57 occurs in it
NAMED = LENGTH - PERIOD + 1
BEFORE = PERIOD - 1  # a string starts at most so far before a sample in its first PERIOD bytes
REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _samples(offsets: np.ndarray) -> np.ndarray:
    """Sampled positions with ``NAMED`` bytes left in their document, by document and position."""
    out = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        n = b - a - NAMED + 1
        if b - a >= LENGTH:
            at = (np.arange(0, n, PERIOD)[:, None] + COVER).ravel()
            out.append(a + at[at < n])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _hashes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each of the ascending ``starts``."""
    out = np.empty(len(starts), np.uint64)
    for first, last in slices(offsets):
        a, b = np.searchsorted(starts, [offsets[first], offsets[last]])
        at = starts[a:b] - offsets[first]
        out[a:b] = span(prefix_sums(data[offsets[first]:offsets[last]]), at, at + length)
    return out


def _near(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which positions lie in one of the ranges from ``starts`` up to and including ``ends``."""
    edge = np.bincount(starts, minlength=offsets[-1] + 1) - np.bincount(ends + 1, minlength=offsets[-1] + 2)[:-1]
    return np.cumsum(edge[:-1]) > 0


class _Asked:
    """Strings of one length at given starts, and how their distinct names are asked about."""

    def __init__(self, data, offsets, starts, length, bits):
        self.offsets, self.starts, self.bits = offsets, starts, bits
        self.names, self.first, self.back = np.unique(_hashes(data, offsets, starts, length),
                                                      return_index=True, return_inverse=True)
        self.order = np.lexsort((self.first, bucket_of(self.names, bits)))

    def question(self, shard, ids) -> pa.Table:
        doc = np.searchsorted(self.offsets, self.starts[self.first[self.order]], "right") - 1

        def runs(a, b):
            held, n = np.unique(doc[a:b], return_counts=True)
            return np.stack([ids[held], n], 1).astype(np.int64).tobytes()

        return ask(shard, self.names[self.order], self.bits, np.uint64, runs)

    def later(self, answers: np.ndarray) -> np.ndarray:
        """The starts of those that also start earlier."""
        elsewhere = np.zeros(len(self.names), bool)
        elsewhere[self.order] = answers > 0
        return self.starts[elsewhere[self.back] | (self.first[self.back] != np.arange(len(self.starts)))]


def _not_earliest(names: np.ndarray, extras: list[bytes]) -> np.ndarray:
    """For ``answer``: 1 where a document with a smaller id has the same name.

    Extras: runs of (document id, how many names it asks about)."""
    runs = np.frombuffer(b"".join(extras), np.int64).reshape(-1, 2)
    order = np.lexsort((np.repeat(runs[:, 0], runs[:, 1]), names))
    later = np.zeros(len(names), bool)
    later[order[1:]] = names[order[1:]] == names[order[:-1]]
    return later


def _covered(starts: np.ndarray) -> np.ndarray:
    """Start and end of each run of bytes covered by the strings at the ascending ``starts``."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    first = np.append(True, starts[1:] > starts[:-1] + LENGTH)
    return np.stack([starts[first], np.append(starts[:-1][first[1:]], starts[-1]) + LENGTH], 1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte covered by a 100-byte string that also starts earlier.

    Returns ``id_col``, ``n_bytes``, ``kept`` (the remaining bytes) and ``removed`` (start and
    end of each removed run). Repeats are judged on the texts as given. A null text is empty;
    texts under 100 bytes are never touched; later copies of a longer text go as a whole. Rows
    without an id are left out; an id that occurs more than once stands for the least of its texts."""
    shards = text_shards(docs, id_col, text_col)
    bits = shards.bits

    def sampled(data, offsets):
        starts = _samples(offsets)
        return starts, *np.unique(_hashes(data, offsets, starts, NAMED), return_inverse=True, return_counts=True)

    def ask_samples(shard, ids, texts, _):
        _, names, _, n = sampled(*utf8(texts))
        return ask(shard, names, bits, np.uint32, lambda a, b: n[a:b].astype(np.uint32).tobytes())

    def contexts(data, offsets, answers):
        """The repeated samples, and the longer strings around those with enough text on both sides."""
        starts, _, back, _ = sampled(data, offsets)
        starts = starts[answers[0][back] > 1]
        doc = np.searchsorted(offsets, starts, "right") - 1
        whole = (starts - BEFORE >= offsets[doc]) & (starts + LENGTH <= offsets[doc + 1])
        return starts, offsets[doc], _Asked(data, offsets, starts[whole] - BEFORE, BEFORE + LENGTH, bits)

    def suffixes(data, offsets, answers):
        """Which positions are settled as repeats, and the suffixes that remain to be merged."""
        samples, floor, longer = contexts(data, offsets, answers)
        settled = longer.later(answers[1])
        settled = _near(offsets, settled, settled + BEFORE)
        open_ = _near(offsets, np.maximum(samples - BEFORE, floor), samples) & ~settled
        for end, n in zip(offsets[1:], np.diff(offsets)):
            open_[end - min(n, LENGTH - 1):end] = False
        return settled, _Asked(data, offsets, np.flatnonzero(open_), LENGTH, bits)

    def ask_contexts(shard, ids, texts, answers):
        return contexts(*utf8(texts), answers)[2].question(shard, ids)

    def ask_suffixes(shard, ids, texts, answers):
        return suffixes(*utf8(texts), answers)[1].question(shard, ids)

    def cut(shard, ids, texts, answers, later):
        data, offsets = utf8(texts)
        lengths = np.diff(offsets)
        own, own_offsets = utf8(texts.filter(pa.array(~later)))
        settled, merged = suffixes(own, own_offsets, answers)
        settled[merged.later(answers[2])] = True
        starts = np.flatnonzero(settled)
        edges = np.searchsorted(starts, own_offsets)
        kept, removed, k = [], [], 0
        for d, copy in enumerate(later):
            if copy:
                runs = np.array([[0, lengths[d]]] if lengths[d] >= LENGTH else np.zeros((0, 2)), np.int64)
            else:
                runs = _covered(starts[edges[k]:edges[k + 1]] - own_offsets[k])
                k += 1
            text, at, parts = data[offsets[d]:offsets[d + 1]], 0, []
            for a, b in runs:
                parts.append(text[at:a].tobytes())
                at = b
            kept.append(b"".join([*parts, text[at:].tobytes()]))
            removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
        return pa.table({"id": pa.array(ids, pa.int64()), "n_bytes": pa.array(lengths, pa.int64()),
                         "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, REMOVED)})

    samples = answer(shards.visit(shards.notes(), ask_samples, QUESTION), count_all, np.uint32)
    longer = answer(shards.visit(shards.notes(samples), ask_contexts, QUESTION), _not_earliest, np.uint64)
    merged = answer(shards.visit(shards.notes(samples, longer), ask_suffixes, QUESTION), _not_earliest, np.uint64)
    return (shards.visit(shards.notes(samples, longer, merged), cut, "id bigint, n_bytes bigint, kept binary, "
                         "removed array<struct<start: bigint, end: bigint>>", copies=True)
            .withColumnRenamed("id", id_col))


def repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` once repeated passages are removed: sizes and digests."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
