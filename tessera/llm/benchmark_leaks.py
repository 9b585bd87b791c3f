"""Benchmark passages inside documents.

A document holds a benchmark item if one of its windows, as many words long
as the item, reaches a weighted similarity of 0.8 in five-word shingles.
Such a window lacks at most a fifth of the item's shingles.  So of any
larger share of them it has at least one, and looking up that share, the
item's rarest shingles, finds every such passage, wherever words are
missing or changed.  All windows around a found shingle are then compared
exactly.  Windows end where their text does, so a passage cut off at the
edge of a document counts with what is there.  Letter case does not count.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import code_points, shingle_hashes, take_ranges, text_chunks, word_bounds, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
ITEMS_AT_ONCE = 20_000     # bounds what is sent to the executors


def text_words(text: str) -> np.ndarray:
    chars, _ = code_points([text.lower()])
    return word_hashes(chars, *word_bounds(chars))


def best_similarity(own: Counter, shingles: list[int], hits: list[int]) -> float:
    """Best weighted Jaccard similarity of an item's shingles and a window of a text that covers one of the ``hits``."""
    size, best, at = own.total(), 0.0, 0
    while at < len(hits):
        # Hits whose windows overlap are searched in one go.
        begin, last = max(0, hits[at] - size + 1), hits[at]
        while at < len(hits) and hits[at] - last < 2 * size:
            last, at = hits[at], at + 1
        room, shared = dict(own), 0
        for end in range(begin, last + size):
            if end < len(shingles) and (new := shingles[end]) in room:
                room[new] -= 1
                shared += room[new] >= 0
            if end - size >= begin and (old := shingles[end - size]) in room:
                room[old] += 1
                shared -= room[old] > 0
            window = min(end + 1, len(shingles)) - max(end - size + 1, 0)
            best = max(best, shared / (size + window - shared))
    return best


class ItemIndex:
    """Benchmark items by their rarest shingles."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.shingles = [], []
        for item_id, text in items:
            words = text_words(text or "")
            if len(words) >= SHINGLE:
                self.ids.append(item_id)
                self.shingles.append(Counter(shingle_hashes(words, SHINGLE).tolist()))
        spread = Counter(shingle for own in self.shingles for shingle in own)
        keys, numbers = [], []
        for number, own in enumerate(self.shingles):
            left = own.total() // 5 + 1
            for shingle in sorted(own, key=lambda x: (spread[x], x)):
                if left <= 0:
                    break
                keys.append(shingle)
                numbers.append(number)
                left -= own[shingle]
        keys, numbers = np.array(keys, np.uint64), np.array(numbers, np.int64)
        order = np.argsort(keys, kind="stable")
        self.numbers = numbers[order]
        self.keys, first = np.unique(keys[order], return_index=True)
        self.offsets = np.append(first, len(keys))

    def leaks(self, texts: list[str]) -> list[dict[int, float]]:
        """For each text, the benchmark items in it and their best similarity."""
        chars, offsets = code_points([text.lower() for text in texts])
        starts, ends = word_bounds(chars)
        words = word_hashes(chars, starts, ends)
        bounds = np.searchsorted(starts, offsets)
        out: list[dict[int, float]] = [{} for _ in texts]
        if len(words) < SHINGLE or not len(self.keys):
            return out
        shingles = shingle_hashes(words, SHINGLE)
        key = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[key] == shingles)
        text = np.searchsorted(bounds, at, "right") - 1
        within = at + SHINGLE <= bounds[text + 1]
        at, text = at[within], text[within]
        items, lengths = take_ranges(self.numbers, self.offsets, key[at])
        hits: dict[int, dict[int, list[int]]] = {}
        for t, item, place in zip(np.repeat(text, lengths).tolist(), items.tolist(), np.repeat(at, lengths).tolist()):
            hits.setdefault(t, {}).setdefault(item, []).append(place - int(bounds[t]))
        for t, found in hits.items():
            own = shingles[bounds[t]:bounds[t + 1] - SHINGLE + 1].tolist()
            for item, places in found.items():
                score = best_similarity(self.shingles[item], own, places)
                if score >= SIMILARITY:
                    out[t][self.ids[item]] = max(score, out[t].get(self.ids[item], 0.0))
        return out


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks``, the benchmark items that each document holds, with their similarity.

    ``benchmark`` (item_id, text) is searched in parts of bounded size.
    Items of fewer than five words have no shingle and match nothing; null
    texts hold nothing.  Repeated items give one entry per ``item_id``.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        found.append(_search(spark.sparkContext.broadcast(
            ItemIndex(list(zip(rows["item_id"].to_pylist(), rows["text"].to_pylist()))))))
    return documents.withColumn("leaks", F.concat(*found))


def _search(index) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))

    @F.arrow_udf("array<struct<item_id:long,similarity:double>>")
    def leaks_of(texts: pa.Array) -> pa.Array:
        return pa.array([[{"item_id": i, "similarity": s} for i, s in sorted(found.items())]
                         for run in text_chunks(texts) for found in index.value.leaks(run)], kind)

    return leaks_of("text")
