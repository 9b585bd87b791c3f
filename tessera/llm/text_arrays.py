"""Numpy views of text batches: code points, words and hashed features.

A batch is a list of strings.  It is laid out as one array of code points
in which every text is followed by one line feed, so no word or n-gram
ever spans two texts.  All hashes are 64-bit and independent of the
batch, the process and the machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 100_000

_PRIME = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_PRIME, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(texts: pa.Array, size: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Split a text column into runs of whole texts of about ``size`` characters; null reads as empty.

    Bounds the working memory of a batch; a single longer text is a run of its own.
    """
    run, used = [], 0
    for value in texts:
        text = value.as_py() or ""
        if run and used + len(text) > size:
            yield run
            run, used = [], 0
        run.append(text)
        used += len(text) + 1
    if run:
        yield run


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, one line feed after each, and the offsets where texts begin (plus the end)."""
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return chars, np.concatenate(([0], np.cumsum(lengths)))


def lower_ascii(chars: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other character as it is."""
    return chars + np.uint32(32) * ((chars >= 65) & (chars <= 90))


def is_space(chars: np.ndarray) -> np.ndarray:
    """Space and the control characters tab to carriage return."""
    return (chars == 32) | ((chars >= 9) & (chars <= 13))


def word_bounds(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every run without white space; the array must end in white space."""
    space = np.concatenate(([True], is_space(chars)))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""
    if len(_CACHE.get("up", ())) < n:
        size = max(n, CHUNK_CHARS + 4096)
        _CACHE.update(up=_powers(_PRIME, size), down=_powers(_INVERSE, size))
    return _CACHE["up"], _CACHE["down"]


def word_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, a polynomial in its characters read off one running sum."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(chars) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum((chars + np.uint32(1)) * up[:len(chars)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one sequence; one hash of the whole if it is shorter.

    No words give no hash.
    """
    n = min(size, len(words))
    if n == 0:
        return words
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_PRIME) + words[i:len(words) - n + 1 + i])
    return out


def hashed_features(texts: Sequence[str], bits: int, grams: Sequence[int],
                    words: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of the character n-grams (and words) of each text.

    One ``(buckets, offsets)`` pair per n-gram size, then one for words;
    the buckets of text i are ``buckets[offsets[i]:offsets[i + 1]]``.
    A-Z count as a-z.  A word that repeats the one before it falls into
    bucket 0 whatever it is, so repetition can be learned as such.  Texts
    are padded with line feeds, which mark the
    end of a text and keep n-grams within it.
    """
    pad = max([1, *grams]) - 1
    chars, offsets = code_points([t + "\n" * pad for t in texts])
    chars = lower_ascii(chars)
    out = []
    for n in grams:
        size = len(chars) - n + 1
        h = np.full(size, n * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
        for i in range(n):
            h = (h ^ chars[i:size + i]) * np.uint32(0x01000193 + 2 * 0x3243F6 * (i + 1) & 0xFFFFFFFF)
            h ^= h >> np.uint32(15)
        buckets = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        out.append((buckets, np.minimum(offsets, size)))
    if words:
        starts, ends = word_bounds(chars)
        hashes = word_hashes(chars, starts, ends)
        hashes[1:][hashes[1:] == hashes[:-1]] = 0
        bounds = np.searchsorted(starts, offsets)
        firsts = bounds[:-1][np.diff(bounds) > 0]
        hashes[firsts] = word_hashes(chars, starts[firsts], ends[firsts])
        out.append(((hashes >> np.uint64(64 - bits)).astype(np.uint32), bounds))
    return out


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring offsets; 0 for an empty range."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return out


def take_ranges(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``values[offsets[i]:offsets[i + 1]]`` for every i of ``index``; also their lengths."""
    lengths = np.diff(offsets)[index]
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(offsets[index] - before, lengths) + np.arange(lengths.sum())], lengths
