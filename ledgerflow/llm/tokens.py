"""Tokenizer files inside Spark tasks, with the pieces of text that recur kept encoded."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces that a Python process keeps encoded; beyond that it starts afresh.
KEPT_PIECES = 1_000_000
#: The same for words in a WordStore, which take about 30 bytes each.
KEPT_WORDS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(4)
def load(path: str) -> Tokenizer:
    """One tokenizer per process. Spark runs the tasks side by side, so the library's own threads are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def piece_lengths(path: str, pieces: list[str]) -> list[int]:
    """Tokens of each piece, encoded by itself."""
    return [len(e.ids) for e in load(path).encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(4)
def latin_letters(path: str) -> dict[int, str]:
    """What the model sees of each Latin letter. Letters that become several pieces of text are left out."""
    tokenizer = load(path)
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    seen = {c: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c)) for c in letters}
    return {ord(c): pieces[0][0] for c, pieces in seen.items() if len(pieces) == 1}


def word_ids(path: str, words: list[str]) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers, for tokenizers that drop white space and case.

    Words of Latin letters go straight to the model, without the comma or full
    stop that may follow and is a token of its own. Other words are encoded as
    short texts, and each token belongs to the word that it starts in.
    """
    tokenizer = load(path)
    out: list[bytes | None] = [None] * len(words)
    known: dict[str, bytes] = {}
    tokenize, letters = tokenizer.model.tokenize, latin_letters(path)

    def plain(word: str) -> bytes:
        if word not in known:
            known[word] = array("i", [t.id for t in tokenize(word)]).tobytes()
        return known[word]

    for i, w in enumerate(words):
        core = w[:-1] if w[-1:] in (",", ".") else w
        if core.isalpha() and (core.isascii() or letters.keys() >= set(map(ord, core))):
            out[i] = plain(core.translate(letters)) + (plain(w[-1]) if core is not w else b"")
    rest = [i for i, x in enumerate(out) if x is None]
    for k in range(0, len(rest), 200):
        part = rest[k : k + 200]
        encoding = tokenizer.encode(" ".join(words[i] for i in part), add_special_tokens=False)
        starts = np.cumsum([0] + [len(words[i]) + 1 for i in part])
        tokens = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
        ends = (4 * np.searchsorted(tokens, starts)).tolist()
        packed = np.array(encoding.ids, "<i4").tobytes()
        for i, a, b in zip(part, ends, ends[1:], strict=False):
            out[i] = packed[a:b]
    return out


class PieceCache:
    """Has unseen pieces encoded together and remembers the results in ``known``."""

    def __init__(self, path: str, encode) -> None:
        self.path, self.encode, self.known = path, encode, {}

    def learn(self, texts: list[list[str]]) -> None:
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            self.known.update(zip(part, self.encode(self.path, part), strict=True))


@lru_cache(8)
def cache(path: str, encode) -> PieceCache:
    return PieceCache(path, encode)


class WordStore:
    """Ids of the words seen so far, in Arrow arrays, which take far less memory than Python objects."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.clear()

    def clear(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each word. Unseen words are encoded together, each once."""
        if len(self.words) > KEPT_WORDS:
            self.clear()
        coded = words.dictionary_encode()
        places = pc.index_in(coded.dictionary, self.words)
        unseen = places.is_null()
        new = coded.dictionary.filter(unseen)
        if len(new):
            packed = word_ids(self.path, new.to_pylist())
            ends = np.cumsum([0] + [len(p) // 4 for p in packed])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            places = pc.replace_with_mask(places, unseen, pa.array(np.arange(len(new)) + len(self.words), pa.int32()))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, ids])
        return self.ids.take(places.take(coded.indices))


@lru_cache(4)
def word_store(path: str) -> WordStore:
    return WordStore(path)
