"""Token ids as files of length-delimited binary records, with an index of where each one starts.

A record is, with all numbers little-endian:

    length of the body     unsigned 64 bits
    its masked checksum    unsigned 32 bits
    body                   width of an id in bytes (2 or 4), 1 if the document has an id of its own
                           or 0 (each 8 bits), that id (64 bits), then the token ids
    its masked checksum    unsigned 32 bits
    a line feed

The checksum is CRC-32, rotated right by 15 bits and shifted by a constant, since a checksum of
data that holds checksums says little. Files stand in ascending order of document id by the number
in their names, and so do the records in each. Spark writes and reads them, so they can lie in any store that it
reaches; a training process reads single records with ``read_record`` at the places in the index.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.tokens import batch_tokenizer, vocabulary
from pulsewire.session import new_work_dir

END_ID = 2
FILE_BYTES = 64_000_000  # of text that go into one file, about
HEAD, BODY, CHECK = "<QI", "<BBq", "<I"
MASK = 0xA282EAD8
INDEX = ("file int", "path string", "offset bigint", "length bigint", "id bigint", "before bigint", "n_tokens bigint",
         "ids_crc32 bigint")


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record without its line feed."""
    body = struct.pack(BODY, width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(body))
    return b"".join([size, struct.pack(CHECK, masked(size)), body, struct.pack(CHECK, masked(body))])


def read_record(data, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and length of the record that starts at ``at``; ValueError if it is damaged."""
    size, check = struct.unpack_from(HEAD, data, at)
    if masked(bytes(data[at:at + 8])) != check:
        raise ValueError(f"the length at {at} is damaged")
    first = at + struct.calcsize(HEAD)
    end = first + size
    body = bytes(data[first:end])
    if len(body) < size or masked(body) != struct.unpack_from(CHECK, data, end)[0]:
        raise ValueError(f"the record at {at} is damaged")
    width, named, doc_id = struct.unpack_from(BODY, body)
    ids = np.frombuffer(body, f"<u{width}", offset=struct.calcsize(BODY)).astype(np.uint32)
    return doc_id if named else None, ids, end + struct.calcsize(CHECK) + 1 - at


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode texts and write their ids, each followed by ``end_id``, below ``path``; returns the index.

    Documents stand in ascending order of their integer id, those without one first and repeated ids
    by length and hash of the text. Null and empty texts are just ``end_id``. ``path`` must be new."""
    file = tokenizer or vocabulary("word_bpe_49k.json")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("id"), F.octet_length("text"), F.xxhash64("text")]

    def encode(batches):
        tokens = batch_tokenizer(file, True)
        width = 2 if max(tokens.size, end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([
                frame(i, np.append(ids, np.uint32(end_id)), width)
                for i, ids in zip(batch["id"].to_pylist(), tokens.encode(batch["text"]))], pa.binary())], ["record"])
        tokens.forget()

    # Spark's writer of text lines puts the bytes of a string as they are and a line feed after them.
    (rows.repartitionByRange(size // file_bytes + 1, *order).sortWithinPartitions(*order).mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("compression", "none").option("maxRecordsPerFile", 0).text(f"{path}/records"))
    return index_token_files(docs.sparkSession, path)


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all records below ``path``, check them and write the index beside them; returns it."""
    def scan(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                data, at, before, found = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    doc_id, ids, length = read_record(data, at)
                    found.append((at, length, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at, before = at + length, before + len(ids)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(found)), *(pa.array(c, pa.int64()) for c in zip(*found))],
                        [x.split()[0] for x in INDEX[1:]])

    single = spark.newSession()  # only its own settings are changed
    single.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")  # a file at a time
    files = single.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    number = F.regexp_extract("path", r".*/part-(\d+)", 1).cast("int")
    (files.select("path", "content").mapInArrow(scan, ", ".join(INDEX[1:])).withColumn("file", number)
     .write.parquet(f"{path}/index"))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """For each record ``id_col``, ``start`` (tokens of all records before it), ``n_tokens``, ``ids_crc32``
    (of the ids as unsigned 32-bit numbers), and its ``path``, ``offset`` and ``length`` in bytes.

    For a shuffled epoch, order the rows by a seeded hash of path and offset."""
    index = spark.read.schema(", ".join([*INDEX[1:], INDEX[0]])).parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_n"))  # a row for each file
    starts = files.select("file", (F.sum("_n").over(Window.orderBy("file")) - F.col("_n")).alias("_start"))
    return index.join(starts, "file").select(F.col("id").alias(id_col), (F.col("_start") + F.col("before")).alias("start"),
                                             "n_tokens", "ids_crc32", "path", "offset", "length")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` written as token records and listed from the files."""
    index = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "tokens") + "/files")
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")
