"""Tokens against the tokenizers library, and packing against its own rules."""

import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pulsewire.llm.packing import best_fit, cut_texts, pack_documents
from pulsewire.llm.tokens import BatchTokenizer, vocabulary
from tests.llm.conftest import prose

ODD = ["'s", " 's", "it's we'll they've I'd 'tis x'", "''s a'b'c 're're", "a  b\n\n c\t\td \n", "   ", " \n", " x 　y",
       "12ab34 5,6;;  ..", "<|endoftext|> x", "a<|startoftext|>b <|endoftext|>", "ÀÉ ΑΣ Σ. İ i̇ ß", " \u0301a e\u0301\u00a0x\u2003y\u200bz", "漢字 😀😀 é́", "don'ts 'm'd", "\r\n \r\n", "x'", "'", "'l 'll 'r", "٣٤ ⅷ"]


def plain(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary(name))


@pytest.mark.parametrize("name, words", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_ids_are_the_tokenizers_own(corpus, name, words):
    r = random.Random(3)
    mixed = ["".join(r.choices([" ", "  ", "\n", "'", "s", "ll", "a", "Z", "7", "!", "é", " "], k=r.randint(0, 30)))
             for _ in range(3000)]
    texts = [t for _, t in corpus] + ODD + mixed
    tokenizer = BatchTokenizer(vocabulary(name), words)
    got = tokenizer.encode(pa.array(texts[:900])) + tokenizer.encode(pa.array(texts[900:]))
    want = plain(name).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for text, a, b in zip(texts, got, want):
        assert a.tolist() == b.ids, repr(text)


def test_plan_fills_sequences_without_overlap():
    r = random.Random(1)
    for _ in range(60):
        capacity = r.choice([5, 16, 64])
        counts = {k: r.randint(1, 40) for k in r.sample(range(1, capacity + 1), r.randint(1, min(capacity, 20)))}
        used, placed = defaultdict(list), defaultdict(list)
        for length, rank, pieces, each, first, place in best_fit(counts, capacity):
            for k in range(pieces):
                placed[length].append(rank + k)
                used[first + k // each].append((place + k % each * length, length))
        assert {k: list(range(n)) for k, n in counts.items()} == dict(placed)
        for slots in used.values():
            at = 0
            for place, length in sorted(slots):
                assert place == at
                at += length
            assert at <= capacity
        assert len(used) == one_by_one(counts, capacity)


def one_by_one(counts, capacity):
    """How many sequences best fit takes when it handles each piece alone."""
    free = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [(f, k) for k, f in enumerate(free) if f >= length]
            if fits:
                free[min(fits)[1]] -= length
            else:
                free.append(capacity - length)
    return len(free)


def test_packs_every_token_once(spark, corpus):
    df = spark.createDataFrame([(i, t, "x", 7) for i, t in corpus], "doc_id long, text string, piece string, length int")
    rows = pack_documents(df, capacity=128, keep_ids=True).collect()
    ids, places, tokenizer = defaultdict(list), defaultdict(list), plain()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) and (r.piece == 0 or r.length == 128)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert dict(ids) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in corpus}
    for slots in places.values():
        ends = [0]
        for offset, length in sorted(slots):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128


def test_memory_does_not_grow_with_the_batch():
    """Ids of a batch are passed on as they are found, not gathered first."""
    def peak(copies):
        batch = pa.record_batch({"id": pa.array(range(100 * copies)), "text": pa.array(texts * copies)})
        tracemalloc.start()
        found = sum(len(b) for b in cut_texts([batch], vocabulary("byte_bpe_50k.json"), 1024, 2, {"id": pa.int64()}))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found >= 100 * copies
        return most

    texts = [prose(k, 4000) for k in range(100)]
    peak(1)
    assert peak(12) < 1.2 * peak(2)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
