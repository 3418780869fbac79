"""The words of many texts as flat arrays of hashes.

Tasks that compare texts by their words work on whole Arrow batches: the words of
all texts of a batch are found and hashed with array operations, so no Python
code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_PIECE = 1 << 18

#: Separators of words in the broad sense: ASCII white space.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


class Words(NamedTuple):
    """``hashes`` of all words in order; those of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, p, np.uint64) for p in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` (uint64), from differences of one running polynomial."""
    size = 1 << max(19, int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and the last one ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``size`` bytes, which bound a task's memory; a longer text is a slice of its own."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def find_words(codes: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of codes with ``letters[code]``; a run never crosses a bound."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = letters[codes]
    cut = np.zeros(len(codes) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends


@lru_cache(maxsize=4)
def _byte_tables(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    letters = np.ones(256, bool)
    letters[list(separators)] = False
    values = np.arange(1, 257, dtype=np.uint64)
    if fold:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        letters[ord("A") : ord("Z") + 1] = letters[ord("a") : ord("z") + 1]
    return letters, mix(values)


def word_hashes(texts: pa.Array, separators: bytes = SPACES, fold: bool = False) -> Words:
    """Hash every word of every text; ``fold`` reads A-Z as a-z. Null texts have no words.

    The bytes are taken in pieces of about a megabyte, cut between words, so the
    working memory does not grow with the length of a text.
    """
    data, bounds = text_bytes(texts)
    letters, values = _byte_tables(separators, fold)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data) and letters[data[end - 1]]:
            gap = np.flatnonzero(~letters[data[end : end + _PIECE]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + _PIECE, len(data))
        piece = data[at:end]
        own = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, "right")] - at
        begin, stop = find_words(piece, own, letters)
        starts.append(begin + at)
        hashes.append(hash_spans(values[piece], begin, stop))
        at = end
    if not starts:
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each ``n`` consecutive words; the caller leaves out those that cross two texts."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * _STEP + words[i : i + size]
    return mix(total)


def spans_within(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """For each of ``size`` word positions, whether ``n`` words from there lie in one text."""
    left = np.repeat(first[1:], np.diff(first))[:size]
    return left - np.arange(size) >= n
