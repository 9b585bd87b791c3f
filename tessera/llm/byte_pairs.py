"""Byte-level BPE encoding and decoding with a given vocabulary.

The pieces that the split pattern finds in a batch are encoded together:
distinct pieces of similar length form one padded matrix of token ids, and
each round merges, in every row, the leftmost pair of minimum rank.  Pair
ranks come from a hash table held in flat arrays.  Rows that have no pair
left leave the matrix, and its columns close up after each merge.

Results: a null text counts as empty, an empty text has no tokens, texts
are encoded whole, and no string is treated as a special token.  Decoding
null or no ids gives no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import code_points, mix, range_sums, take_ranges, text_chunks, word_hashes

OTHER, LETTER, NUMBER, SPACE, END = range(5)

NO_PAIR = np.int32(2**31 - 1)
MAX_WIDTH = 512            # longer pieces are merged one by one with a priority queue
CACHED_PIECES = 100_000    # per worker; bounds the memory of remembered pieces
CACHED_LENGTH = 64
DECODED_AT_ONCE = 200_000  # ids


class PairTable:
    """(left id, right id) -> rank of the merged token, by open addressing in numpy arrays."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.probes = 1
        slots = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]] = keys[placed]
            self.ranks[slots[placed]] = ranks[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, ranks = keys[rest], ranks[rest]
            slots = (slots[rest] + 1) & (len(self.keys) - 1)
            self.probes += bool(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; ``NO_PAIR`` where there is none or an id is negative."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        out = np.full(keys.shape, NO_PAIR, np.int32)
        flat, found = keys.ravel(), out.ravel()
        todo = np.flatnonzero(flat >= 0)
        slots = self._slot(flat[todo])
        for _ in range(self.probes):
            held = self.keys[slots]
            hit = held == flat[todo]
            found[todo[hit]] = self.ranks[slots[hit]]
            on = ~hit & (held != -1)
            todo, slots = todo[on], (slots[on] + 1) & (len(self.keys) - 1)
            if not len(todo):
                break
        return found.reshape(keys.shape)


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or another."""
    classes = np.zeros(0x110000, np.uint8)
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    everything = "".join(points)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        classes[[ord(c) for c in regex.findall(pattern, everything)]] = kind
    return classes


class BytePairCodec:
    """Encoder and decoder of one vocabulary of byte strings and their ranks.

    Texts are split as by the pattern

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    whose pieces are runs of one character class, so their bounds follow
    from the classes of neighbouring characters.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.classes = character_classes()
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.token_offsets = np.concatenate(([0], np.cumsum([len(t) for t in self.tokens])))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = PairTable(np.fromiter(pairs.keys(), np.int64, len(pairs)),
                               np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.known: dict[int, bytes] = {0: b""}

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def piece_starts(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts begin; the line feed after each text is a piece of its own."""
        kind = self.classes[chars]
        kind[offsets[1:] - 1] = END
        begins = np.ones(len(chars) + 3, bool)
        begins[1:len(chars)] = kind[1:] != kind[:-1]
        # The last white space before other characters stands alone, or, if it is a space, joins them.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
        begins[last] = True
        begins[last[chars[last] == 32] + 1] = False
        # An apostrophe that begins a piece takes the letters of a contraction with it.
        quote = np.flatnonzero(chars[:-1] == ord("'"))
        quote = quote[begins[quote] & (kind[quote + 1] == LETTER)]
        first, second = chars[quote + 1], chars[np.minimum(quote + 2, len(chars) - 1)]
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        begins[quote[one | two] + 1] = False
        begins[quote[one] + 2] = True
        begins[quote[two] + 3] = True
        return np.flatnonzero(begins[:len(chars)])

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        chars, offsets = code_points(texts)
        starts = self.piece_starts(chars, offsets)
        ends = np.append(starts[1:], len(chars))
        text_of = np.searchsorted(starts, offsets)
        hashes = word_hashes(chars, starts, ends)
        # Long pieces can be made to share such a hash, so they get one of their characters that cannot.
        for i in np.flatnonzero(ends - starts > CACHED_LENGTH):
            digest = hashlib.blake2b(chars[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        hashes[text_of[1:] - 1] = 0                       # the line feeds after the texts
        distinct, first, index = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        found = list(map(self.known.get, keys))
        new = [i for i, ids in enumerate(found) if ids is None]
        pieces = [chars[starts[first[i]]:ends[first[i]]].tobytes().decode("utf-32-le", "surrogatepass")
                  .encode("utf-8", "replace") for i in new]
        for i, piece, ids in zip(new, pieces, self._encode_pieces(pieces)):
            found[i] = ids
            if len(piece) <= CACHED_LENGTH and len(self.known) < CACHED_PIECES:
                self.known[keys[i]] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, lengths = take_ranges(np.frombuffer(b"".join(found), "<i4"),
                                   np.concatenate(([0], np.cumsum(sizes))), index)
        return ids, range_sums(lengths, text_of).astype(np.int64)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > MAX_WIDTH:
                out[i] = self._merge_long(piece)
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, rows in by_width.items():
            step = max(1, 2_000_000 // width)
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        out: list[bytes] = [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_PAIR
            if done.any():
                packed, size = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
                left = 4 * (ids[done] >= 0).sum(1)
                for i, (row, n) in enumerate(zip(rows[done].tolist(), left.tolist())):
                    out[row] = packed[i * size:i * size + n]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            line = np.arange(len(rows))
            # Close the gap right of the merged pair; the last column is always padding.
            ids[line, at] = best
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = keep[:, 1:]
            ranks = ranks[keep].reshape(len(rows), -1)
            ids = np.concatenate((ids, np.full((len(rows), 1), -1, np.int32)), 1) if ids.shape[1] < 2 else ids
            if not ranks.shape[1]:
                ranks = np.full((len(rows), 1), NO_PAIR, np.int32)
            right = np.minimum(at + 1, ids.shape[1] - 1)
            fits = at < ranks.shape[1]
            ranks[line[fits], at[fits]] = self.pairs.lookup(ids[line, at], np.where(right > at, ids[line, right], -1))[fits]
            before = at > 0
            ranks[line[before], at[before] - 1] = self.pairs.lookup(ids[line[before], at[before] - 1], best[before])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, in time n log n."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pairs.lookup(ids[:-1], ids[1:]).tolist()
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of, tokens = self.ranks.get, self.tokens
        heap = [(rank, i) for i, rank in enumerate(first) if rank != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or rank_of(tokens[ids[i]] + tokens[ids[j]]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n:
                    new = rank_of(tokens[ids[left]] + tokens[ids[right]])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def decode_batch(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and the number of bytes of each id."""
        return take_ranges(self.token_bytes, self.token_offsets, ids)


def share_codec(spark: SparkSession, path: str) -> Broadcast:
    """Send the vocabulary of a rank file to the executors; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(BytePairCodec.from_file(path))


def _offsets(lengths: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(np.concatenate([*lengths, np.zeros(0, np.int64)])))).astype(np.int32)


def _ids(ids: Column | str) -> Column:
    """Ids with null as none.

    The expression around the ids also keeps Spark from chaining two
    functions into one call each, which would encode every text again for
    every use of its ids.
    """
    return F.coalesce(ids, F.array().cast("array<int>"))


def encode(text: Column | str, codec: Broadcast) -> Column:
    """Token ids of a text column, ``array<int>``."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        parts = [codec.value.encode_batch(run) for run in text_chunks(texts)]
        ids = np.concatenate([ids for ids, _ in parts] + [np.zeros(0, np.int32)])
        return pa.ListArray.from_arrays(_offsets([n for _, n in parts]), ids)

    return ids_of(text)


def encode_checked(text: Column | str, codec: Broadcast) -> Column:
    """``struct<ids, intact>`` of a text column: its token ids, and whether they decode to the same text.

    Both steps share one worker process, and so one copy of the vocabulary.
    """

    @F.arrow_udf("ids array<int>, intact boolean")
    def checked(texts: pa.Array) -> pa.Array:
        ids, sizes, intact = [np.zeros(0, np.int32)], [], []
        for run in text_chunks(texts):
            found, counts = codec.value.encode_batch(run)
            data, lengths = codec.value.decode_batch(found)
            ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
            intact += [data[a:b].tobytes() == t.encode() for t, a, b in zip(run, ends, ends[1:])]
            ids.append(found)
            sizes.append(counts)
        lists = pa.ListArray.from_arrays(_offsets(sizes), np.concatenate(ids))
        return pa.StructArray.from_arrays([lists, pa.array(intact, pa.bool_())], names=["ids", "intact"])

    return checked(text)


def decode(ids: Column | str, codec: Broadcast) -> Column:
    """Bytes that a column of token ids stands for, ``binary``."""

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(_lengths(lists))
        data, sizes = [], []
        for at in range(0, len(values), DECODED_AT_ONCE):
            part, lengths = codec.value.decode_batch(values[at:at + DECODED_AT_ONCE])
            data.append(part.tobytes())
            sizes.append(lengths)
        bounds = _offsets(sizes)[np.concatenate(([0], ends))]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(data))])

    return bytes_of(_ids(ids))


def packed_ids(ids: Column | str) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, ``binary``."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        return pa.Array.from_buffers(pa.binary(), len(lists),
                                     [None, pa.py_buffer(_offsets([4 * _lengths(lists)])), pa.py_buffer(values.tobytes())])

    return pack(_ids(ids))


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
