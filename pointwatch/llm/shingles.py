"""Word and shingle fingerprints of whole texts, computed on arrays of bytes.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text's
shingles are its distinct runs of `width` consecutive words; a text with fewer
words has one shingle, the whole sequence; a text without words (or null) has
none.  Fingerprints are 64 bits wide and depend on the words only, so they agree
between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
BLOCK = 1 << 20  # bytes hashed at a time: bounds memory for texts of any length

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x5851F42D4C957F2D)
_STEP_BACK = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_forward = _powers(_STEP, BLOCK + 1)
_backward = _powers(_STEP_BACK, BLOCK + 1)


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, bytes) cut at white space, of about BLOCK bytes or one longer word."""
    at, n = 0, len(data)
    while n - at > BLOCK:
        window = np.frombuffer(data, np.uint8, BLOCK, at)
        spaces = np.flatnonzero(_IS_SPACE[window[::-1]])
        size = BLOCK - int(spaces[0]) if len(spaces) else BLOCK
        while not len(spaces) and at + size < n:
            more = np.frombuffer(data, np.uint8, min(BLOCK, n - at - size), at + size)
            spaces = np.flatnonzero(_IS_SPACE[more])
            size += int(spaces[0]) + 1 if len(spaces) else len(more)
        yield at, data[at : at + size]
        at += size
    if at < n:
        yield at, data[at:]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, start offset) of each white-space-separated word, in order."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for offset, block in _blocks(data):
        codes = np.frombuffer(block, np.uint8)
        n = len(codes)
        edge = np.empty(n + 1, np.int8)
        inside = ~_IS_SPACE[codes]
        edge[0], edge[n] = inside[0], -np.int8(inside[n - 1])
        np.subtract(inside[1:], inside[:-1], out=edge[1:n], dtype=np.int8)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(first):
            continue
        ahead = _forward if n <= BLOCK else _powers(_STEP, n + 1)
        back = _backward if n <= BLOCK else _powers(_STEP_BACK, n + 1)
        total = np.empty(n + 1, np.uint64)
        total[0] = 0
        np.cumsum(_BYTE_CODE[codes] * ahead[:n], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * back[first]))
        starts.append(first + offset)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: Iterable[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text, in the order of `texts`."""
    group, size = [], 0
    for text in texts:
        data = b"" if text is None else text.encode("utf-8", "surrogatepass").lower()
        group.append(data)
        size += len(data)
        if size >= BLOCK:
            yield from _sets(group, width)
            group, size = [], 0
    yield from _sets(group, width)


def _sets(group: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, starts = word_hashes(b"\n".join(group))
    ends = np.cumsum([len(x) + 1 for x in group])
    cuts = np.concatenate(([0], np.searchsorted(starts, ends)))
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words[k : k + n] * _PLACE[k]
    runs = mix(runs)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            short = (words[a:b] * _PLACE[width + b - a : width + 2 * (b - a)]).sum(dtype=np.uint64)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
