"""Exact token counts of whole texts, the huge ones in overlapping chunks.

A byte-level BPE tokenizer never lets a token run from a visible character into
the white space after it. Such a place is a boundary whatever surrounds it, so
the text on either side can be encoded by itself. Huge texts are encoded in
chunks that overlap. Where both chunks put a token boundary at such a place,
the count changes over from one to the other. If an overlap has none, it is
widened until it does or the text ends.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import cache, load, piece_lengths, tokenizer_file

#: Characters in a chunk of a huge text, and in the overlap of two chunks at first.
CHUNK, OVERLAP = 40_000, 400
#: Blanks and line ends after a visible character. Only these two: both are white space to every library.
_STABLE = re.compile(r"(?<=\S)(?=[ \n])")


def _ends(path: str, text: str) -> list[int]:
    """Where each token ends, in characters."""
    return [end for _, end in load(path).encode(text, add_special_tokens=False).offsets]


def _count_chunks(path: str, text: str, chunk: int, overlap: int) -> int:
    start, stop, total, cut, passed = 0, min(chunk, len(text)), 0, 0, 0
    ends = _ends(path, text[:stop])
    while stop < len(text):
        width, place = overlap, None
        while place is None and width < stop - start:
            begin = stop - width
            following = _ends(path, text[begin : stop + chunk])
            mine, theirs = {start + e for e in ends}, {begin + e for e in following}
            common = [m.start() for m in _STABLE.finditer(text, max(begin, cut) + 1, stop) if m.start() in mine and m.start() in theirs]
            place = common[-1] if common else None
            width *= 2
        if place is None:  # no boundary in the whole chunk: it grows
            stop = min(len(text), stop + max(chunk, stop - start))
            ends = _ends(path, text[start:stop])
            continue
        total += bisect_right(ends, place - start) - passed
        passed = bisect_right(following, place - begin)
        start, stop, cut, ends = begin, min(len(text), stop + chunk), place, following
    return total + len(ends) - passed


def counted(texts: list[str], path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Tokens of each text. Texts within a chunk are summed over pieces between stable boundaries."""
    pieces_of = cache(path, piece_lengths)
    out: list[int] = []
    for i in range(0, len(texts), 500):
        split = [_STABLE.split(t) if len(t) <= chunk else None for t in texts[i : i + 500]]
        pieces_of.learn([pieces for pieces in split if pieces])
        out += [sum(map(pieces_of.known.__getitem__, pieces)) if pieces else _count_chunks(path, t, chunk, overlap) for pieces, t in zip(split, texts[i : i + 500], strict=True)]
    return out


def token_counts(docs: DataFrame, path: str | None = None, text: str = "text", keep: tuple[str, ...] = ("doc_id",), limit: int = 1024) -> DataFrame:
    """Count each text's tokens without special tokens around it.

    Returns the ``keep`` columns, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty
    and has no tokens. Special strings inside a text are handled as the
    tokenizer file says. Repeated rows are counted each; an empty table gives
    no rows; other columns are ignored.
    """
    path = path or tokenizer_file("byte_bpe_50k.json")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.array(counted(batch["_text"].to_pylist(), path), pa.int64())
            names = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), n], [*names, "n_tokens"])

    source = docs.select(*keep, F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("_text").schema)
    return source.mapInArrow(rows, f"{fields}, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
