"""Words of texts inside Spark tasks: runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8; a null text has none."""
    return (text or "").encode().translate(_AS_WORDS).split()


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose words fit a worker's memory."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
