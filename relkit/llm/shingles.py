"""Vectorised word hashing: the words and word shingles of many texts at once.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return, after A-Z are lower-cased. Every word gets a 64-bit hash, and a shingle
of ``width`` words gets a 64-bit hash of its words in order. All functions take the
UTF-8 bytes of a whole Arrow batch, so no text is handled on its own in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)  # odd, 3 mod 8: all powers stay distinct
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)
_CHUNK_BYTES = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_POWERS = _powers(int(_MULTIPLIER), _CHUNK_BYTES + 1)
_INVERSES = _powers(_inverse(int(_MULTIPLIER)), _CHUNK_BYTES + 1)


def in_pieces(batches: Iterator[pa.RecordBatch], text_col: str = "text",
              most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, to bound working memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for first, last in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(int(first), int(last - first))


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds of each text in them.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of each span of bytes, from one running sum over a chunk."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + _CHUNK_BYTES, side="right")), first + 1)
        length = int(ends[last - 1] - base)
        if length > _CHUNK_BYTES:  # one word longer than a chunk
            powers = _powers(int(_MULTIPLIER), length)
            out[first] = (_CODES[raw[base:base + length]] * powers).sum(dtype=np.uint64)
        else:
            sums = np.zeros(length + 1, np.uint64)
            np.cumsum(_CODES[raw[base:base + length]] * _POWERS[:length], out=sums[1:])
            at = starts[first:last] - base
            out[first:last] = (sums[ends[first:last] - base] - sums[at]) * _INVERSES[at]
        first = last
    return mix(out)


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; a text's end also ends its last word."""
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~((raw == 0x20) | ((raw - np.uint8(9)) < np.uint8(5)))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    joined = np.unique(inner[solid[inner] & solid[inner + 1]])
    if not len(joined):
        return edges[::2], edges[1::2]
    return (np.sort(np.concatenate([edges[::2], joined])),
            np.sort(np.concatenate([edges[1::2], joined])))


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the bounds of each text's words among them."""
    starts, ends = word_spans(raw, bounds)
    return _hash_spans(raw, starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words inside a text, and each text's bounds.

    A text with fewer words has one shingle of all its words; one without words, none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rolled = padded[:len(words)].copy()
    for step in range(1, width):
        rolled *= _MULTIPLIER
        rolled += padded[step:step + len(words)]
        rolled ^= rolled >> _SHIFT
    starts = np.ones(len(words), bool)
    for back in range(1, width):  # no run starts in a text's last width - 1 words
        starts[np.maximum(bounds[1:] - back, bounds[:-1])[counts > 0]] = False
    short = np.flatnonzero((counts > 0) & (counts < width))
    starts[bounds[short]] = True
    for text in short:
        value = np.uint64(counts[text])
        for word in words[bounds[text]:bounds[text + 1]]:
            value = mix(np.array([value]) + word)[0]
        rolled[bounds[text]] = value
    return mix(rolled[starts]), edges


def distinct_shingles(texts: pa.Array | pa.ChunkedArray,
                      width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, in a row, and each text's bounds."""
    values, edges = shingle_hashes(*word_hashes(*text_buffers(texts)), width)
    for first, last in zip(edges[:-1], edges[1:]):
        values[first:last].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[edges[:-1][np.diff(edges) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[edges]
