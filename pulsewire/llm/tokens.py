"""Tokenizing whole batches of texts with a BPE vocabulary.

Most words of a corpus recur, so a batch is split into pieces (words with their leading space,
numbers, punctuation, white space) with array operations, and only pieces not met before go
through the tokenizer. BPE never merges across pieces, hence the ids are exactly those of
tokenizing each text as a whole.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsewire.llm.hashing import LOWER, prefix_sums, slices, span, utf8

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
REMEMBERED = 400_000
AT_ONCE = 20_000  # pieces in one call of the tokenizer, whose results take many times their size
JOINING = 4
SPACE_BYTE = "\u0120"  # how byte-level vocabularies write a space
_ASCII_KINDS = np.array([JOINING if c > 127 or c == 39 else SPACE if c in WHITE_SPACE else LETTER if chr(c).isalpha()
                         else NUMBER if chr(c).isdigit() else OTHER for c in range(256)])


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        k = unicodedata.category(chr(c))[0]
        if k in "LN":
            kinds[c] = LETTER if k == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def piece_starts(chars: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of non-empty texts that start at ``firsts``."""
    n = len(chars)
    kind = _classes()[chars]
    begins = np.zeros(n + 1, bool)
    begins[firsts] = begins[n] = True
    run = begins.copy()
    run[1:n] |= kind[1:] != kind[:-1]
    starts = run[:n].copy()
    # The last white space before a text goes on is split off; if it is a space, it joins what follows.
    last = np.flatnonzero((kind == SPACE) & run[1:] & ~begins[1:])
    starts[last] = True
    starts[last[chars[last] == 32] + 1] = False
    padded = np.append(chars, [0, 0, 0])
    quotes = np.flatnonzero(starts & (chars == 39))
    for ending in CONTRACTIONS:
        at = quotes
        for k, letter in enumerate(ending, 1):
            at = at[(padded[at + k] == ord(letter))]
            at = at[~begins[at + k]]
        starts[at + 1] = False
        after = at + 1 + len(ending)
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


def word_bounds(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces, in bytes, of non-empty texts that start at ``firsts``, without white space.

    ASCII letters, digits and signs are told apart; apostrophes and what is not ASCII may belong to either side."""
    kind = _ASCII_KINDS[data]
    edges = np.ones(len(data) + 1, bool)
    edges[1:-1] = (kind[1:] != kind[:-1]) & ((np.maximum(kind[1:], kind[:-1]) < JOINING) | (kind[1:] == SPACE) | (kind[:-1] == SPACE))
    edges[firsts] = True
    edges = np.flatnonzero(edges)
    words = kind[edges[:-1]] != SPACE
    return edges[:-1][words], edges[1:][words]


class BatchTokenizer:
    """Token ids of string columns, as the tokenizers library gives them for each text as a whole.

    ``words``: the vocabulary takes lower-case words, numbers and signs apart and drops white space;
    else it is a byte-level one. Texts that hold the string of a special token go through the library as they are."""

    def __init__(self, path: str, words: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer, self.words = Tokenizer.from_file(path), words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.forget()

    def forget(self) -> None:
        """Drop the remembered pieces: their hashes in ascending order, and where their ids are."""
        self.names, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column) -> list[np.ndarray]:
        """The ids of each text; none for a null."""
        return [ids for part in self.encode_parts(column) for ids in part]

    def encode_parts(self, column) -> Iterator[list[np.ndarray]]:
        """The same a few texts at a time, so that the ids of a large column are never all in memory."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        whole = np.zeros(len(column), bool)
        for content in self.special:
            whole |= np.asarray(pc.fill_null(pc.match_substring(column, content), False))
        data, offsets = utf8(column)
        for a, b in slices(offsets):
            out = self._encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            for k in np.flatnonzero(whole[a:b]):
                out[k] = np.array(self.tokenizer.encode(column[a + k].as_py(), add_special_tokens=False).ids, np.uint32)
            yield out
            del out

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        firsts = np.unique(offsets[:-1][offsets[:-1] < len(data)])
        if self.words:
            starts, ends = word_bounds(data, firsts)
            hashes = span(prefix_sums(LOWER[data]), starts, ends)
        else:
            chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            at = np.flatnonzero((data & 0xC0) != 0x80)  # where each code point starts
            starts = at[piece_starts(chars, np.searchsorted(at, firsts))]
            ends = np.append(starts[1:], len(data))
            hashes = span(prefix_sums(data), starts, ends)
        if not len(starts):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        coded = pa.array(hashes).dictionary_encode()
        which, names = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        example = np.empty(len(names), np.int64)
        example[which[::-1]] = np.arange(len(which))[::-1]
        row = self._rows(names, lambda k: data[starts[example[k]]:ends[example[k]]].tobytes().decode())
        begin, sizes = self.begin[row][which], self.count[row][which]
        total = np.cumsum(sizes)
        out = self.ids[np.arange(total[-1]) + np.repeat(begin - total + sizes, sizes)]
        cuts = np.append(0, total)[np.searchsorted(starts, offsets)]
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _rows(self, names: np.ndarray, piece: Callable[[int], str]) -> np.ndarray:
        """Where the pieces of these hashes are remembered; new ones are tokenized first."""
        if len(self.names) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.names, names)
        new = np.flatnonzero(np.append(self.names, np.uint64(0))[at] != names) if len(self.names) else np.arange(len(names))
        if len(new):
            new = new[np.argsort(names[new])]
            parts = [part for k in range(0, len(new), AT_ONCE) for part in self._tokenize([piece(i) for i in new[k:k + AT_ONCE]])]
            count = np.fromiter(map(len, parts), np.int64, len(parts))
            begin = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, *parts])
            place = np.searchsorted(self.names, names[new])
            self.names, self.begin, self.count = (np.insert(old, place, own) for old, own in [
                (self.names, names[new]), (self.begin, begin), (self.count, count)])
            at = np.searchsorted(self.names, names)
        return at

    def _tokenize(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece. Plain words need no more than the merges of the model."""
        found, merge = [None] * len(pieces), self.tokenizer.model.tokenize
        for k, p in enumerate(pieces):
            if not (p.isascii() and p.isprintable()):
                continue
            if not self.words:
                found[k] = [t.id for t in merge(p.replace(" ", SPACE_BYTE))]
            elif "'" not in p and (len(p) == 1 or not p.isdigit()):
                found[k] = [t.id for t in merge(p.lower())]
        left = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(left, self.tokenizer.encode_batch_fast([pieces[k] for k in left], add_special_tokens=False)):
            found[k] = e.ids
        return [np.array(ids, np.uint32) for ids in found]


@lru_cache(4)
def batch_tokenizer(path: str, words: bool = False) -> BatchTokenizer:
    """One tokenizer for each file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BatchTokenizer(path, words)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
