"""Two-stage suffix sorting inside one task, and the repeated windows that it shows."""

from __future__ import annotations

import numpy as np


def _next_true(mask: np.ndarray) -> np.ndarray:
    """For each position, the first position from there on where the mask holds."""
    n = len(mask)
    at = np.where(mask, np.arange(n), n)
    return np.minimum.accumulate(at[::-1])[::-1]


def sorted_suffixes(text: bytes, ends: np.ndarray, needed: np.ndarray, small: np.ndarray, depth: int) -> np.ndarray:
    """Order the needed suffixes by their first ``depth`` bytes.

    Suffixes smaller than their successor (``small``) are compared directly.
    Every other one starts with a byte above or equal to its successor's, so a
    scan of the finished buckets, in byte order, meets its successor first and
    puts it in place without comparing anything.
    """
    x = np.frombuffer(text, np.uint8)
    first = np.zeros(len(x), bool)
    first[0] = True
    first[ends[:-1]] = True
    induced = needed & ~small
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    direct = np.flatnonzero(needed & small)
    direct = direct[np.argsort(x[direct], kind="stable")]
    bounds = np.searchsorted(x[direct], np.arange(257))
    out = []
    for c in range(256):
        bucket = waiting[c]
        waiting[c] = []
        head = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        bucket = [head]
        while len(head):  # runs of one byte: the successor stands in this bucket
            before = head[~first[head]] - 1
            head = before[induced[before] & (x[before] == c)]
            bucket.append(head)
        own = direct[bounds[c] : bounds[c + 1]].tolist()
        own.sort(key=lambda i: text[i : i + depth])
        bucket.append(np.array(own, np.int64))
        done = np.concatenate(bucket)
        out.append(done)
        before = done[~first[done]] - 1
        before = before[induced[before] & (x[before] > c)]
        heads = x[before]
        before = before[np.argsort(heads, kind="stable")]
        counts = np.bincount(heads, minlength=256)
        for b, part in zip(np.flatnonzero(counts), np.split(before, np.cumsum(counts[counts > 0])[:-1]), strict=False):
            waiting[b].append(part)
    return np.concatenate(out)


def repeated_windows(parts: list[bytes], width: int) -> list[np.ndarray]:
    """For each part, the offsets whose ``width`` bytes also start at another offset of any part."""
    text = b"".join(parts)
    if not text:
        return [np.empty(0, np.int64) for _ in parts]
    x = np.frombuffer(text, np.uint8)
    n = len(x)
    lengths = np.array([len(p) for p in parts])
    ends = np.cumsum(lengths)
    end = np.repeat(ends, lengths)
    start = np.arange(n) + width <= end
    step = np.ones(n, np.int8)
    step[:-1] = np.sign(x[1:].astype(np.int16) - x[:-1])
    step[ends[ends > 0] - 1] = 1  # nothing follows: compared directly
    small = step[np.minimum(_next_true(step != 0), n - 1)] > 0
    # A window that never rises has no place where induction could begin. It is looked up by its bytes.
    rises = step > 0
    rises[ends[ends > 0] - 1] = False
    flat = start & (_next_true(rises) >= np.arange(n) + width - 1)
    # Each window needs its chain of successors up to the next suffix that is compared directly.
    chain = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(start & ~flat)
    np.add.at(chain, at, 1)
    np.add.at(chain, _next_true(small)[at] + 1, -1)
    order = sorted_suffixes(text, ends[lengths > 0], np.cumsum(chain)[:n] > 0, small, width)
    wanted = order[(start & ~flat)[order]]
    listed = wanted.tolist()
    same = np.fromiter((text[a : a + width] == text[b : b + width] for a, b in zip(listed, listed[1:], strict=False)), bool, max(0, len(listed) - 1))
    hit = np.zeros(n, bool)
    hit[wanted[1:][same]] = True
    hit[wanted[:-1][same]] = True
    seen: dict[bytes, int] = {}
    for i in np.flatnonzero(flat).tolist():
        j = seen.setdefault(text[i : i + width], i)
        if j != i:
            hit[[i, j]] = True
    return [np.flatnonzero(hit[e - k : e]) for e, k in zip(ends, lengths, strict=True)]
