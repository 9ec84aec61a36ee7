"""Token records: an exact round trip, and single reads in shuffled order."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsewire.llm.record_files import frame, read_index, read_record, write_token_files
from pulsewire.llm.tokens import vocabulary


@pytest.mark.parametrize("file_bytes", [20_000, 10_000_000])
def test_round_trip(spark, tmp_path, corpus, file_bytes):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = [(i - 40, t) for i, t in corpus] + [(None, "no id"), (10**12, "far away"), (7, "again"), (7, "again")]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string").repartition(5)
    index = write_token_files(df, str(tmp_path / "out"), file_bytes=file_bytes).toPandas().sort_values("start")
    assert (len(set(index.path)) > 3) == (file_bytes == 20_000)
    ids = {(i, t): [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    got, start = [], 0
    for r in index.itertuples():
        with open(r.path.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            doc_id, found, length = read_record(f.read(r.length))
        assert (r.start, r.n_tokens, r.length) == (start, len(found), length)
        assert r.ids_crc32 == zlib.crc32(found.astype("<u4").tobytes())
        got.append((doc_id, found.tolist()))
        start += len(found)
    assert sorted(map(str, got)) == sorted(str((i, ids[i, t])) for i, t in rows)
    assert [i for i, _ in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))


def test_damage_is_found():
    record = frame(-5, np.array([1, 70_000], np.uint32), 4)
    assert read_record(b"xx" + record, 2)[1].tolist() == [1, 70_000]
    r = random.Random(1)
    for at in range(len(record)):
        broken = bytearray(record)
        broken[at] ^= r.randint(1, 255)
        with pytest.raises(ValueError):
            read_record(bytes(broken))


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_files(df, str(tmp_path / "out")).collect() == []
    assert read_index(spark, str(tmp_path / "out")).collect() == []
