"""Near-duplicate documents by HyperMinHash.

A document's distinct word shingles are hashed once; the leading bits of a
hash choose one of 128 buckets, and each bucket keeps its smallest value,
compressed to 16 bits: the number of leading zeros and ten bits of what
follows.  Empty buckets borrow from another bucket in a fixed order, so
short texts have full registers too.

Bands of four registers bring documents together.  Documents with equal
shingle sets are first merged into one representative.  In each band group
every member is paired with the group's hub, the document that shares most
bands with others, never with every other member, so pairs grow with the
members and not with their square.  The registers' Jaccard estimate,
corrected for chance collisions, drops hopeless pairs, and the full shingle
sets confirm the others.

Documents that still share a band with another component are then joined
on the rarest shingles of their sets.  Two sets over the threshold always
have one of these in common, while texts that only share a template do not
meet there, so the join misses no pair and large families stay cheap.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm.text_arrays import (code_points, lower_ascii, mix, shingle_hashes, text_chunks, word_bounds,
                                     word_hashes)
from tessera.operators.components import connected_components
from tessera.session import scratch_path

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
ROWS_PER_BAND = 4
BANDS = BUCKETS // ROWS_PER_BAND
SLACK = 0.15       # four standard errors of the estimate from 128 registers
RARE = 10          # shingles in at most so many documents need no order among them
COMMON = 2_000_000  # bounds the table of common shingles that is sent to the executors

_SKETCH = "n_shingles long, set_id binary, registers binary, bands array<long>"


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    chars, offsets = code_points(texts)
    chars = lower_ascii(chars)
    starts, ends = word_bounds(chars)
    words = word_hashes(chars, starts, ends)
    return [np.unique(shingle_hashes(part, size)) for part in np.split(words, np.searchsorted(starts, offsets[1:-1]))]


def _borrow_order() -> np.ndarray:
    """For every bucket all buckets in an order of its own."""
    return mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS).argsort(1)


BORROW = _borrow_order()


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed bucket minima of a non-empty sorted shingle set."""
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    used, first = np.unique(bucket, return_index=True)
    rest = (shingles[first] << np.uint64(BUCKET_BITS)) | np.uint64(1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    values = np.zeros(BUCKETS, np.uint16)
    values[used] = (64 - exponent) << MANTISSA_BITS | mantissa
    if len(used) < BUCKETS:
        filled = np.zeros(BUCKETS, bool)
        filled[used] = True
        empty = np.flatnonzero(~filled)
        values[empty] = values[BORROW[empty, filled[BORROW[empty]].argmax(1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS_PER_BAND).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def chance_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Share of registers that two unrelated sets of these sizes have in common."""
    ratio = n / m
    return 0.169919487159739 * 4 * ratio / (1 + ratio) ** 2 / (1 << MANTISSA_BITS)


def sketch(text: Column | str, shingle: int) -> Column:
    """Set size, set digest, registers and band keys of a text; without words the size is 0 and the rest null."""

    @F.arrow_udf(_SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, ids, regs, bands = [], [], [], []
        for run in text_chunks(texts):
            for shingles in shingle_sets(run, shingle):
                sizes.append(len(shingles))
                values = registers(shingles) if len(shingles) else None
                ids.append(None if values is None else hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                regs.append(None if values is None else values.tobytes())
                bands.append(None if values is None else band_keys(values))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(regs, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["n_shingles", "set_id", "registers", "bands"])

    return sketches(text)


@F.arrow_udf(DoubleType())
def estimate(left: pa.Array, right: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
    """Jaccard similarity estimated from two columns of registers and their set sizes."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in (left, right))
    chance = chance_collisions(n.to_numpy(), m.to_numpy())
    return pa.array(((a == b).mean(1) - chance) / (1 - chance))


def alike(left: Column, right: Column, shingle: int, percent: int) -> Column:
    """Whether two texts' full shingle sets reach the similarity."""

    @F.arrow_udf("boolean")
    def verified(a: pa.Array, b: pa.Array) -> pa.Array:
        out, known, last = [], None, None
        for x, y in zip(a, b):
            x, y = x.as_py(), y.as_py()
            if y != last:
                last, known = y, shingle_sets([y], shingle)[0]
            own = shingle_sets([x], shingle)[0]
            shared = len(np.intersect1d(own, known, assume_unique=True))
            out.append(100 * shared >= percent * (len(own) + len(known) - shared))
        return pa.array(out, pa.bool_())

    return verified(left, right)


def prefix_lengths(n: int, percent: int) -> tuple[int, int]:
    """How many of its first shingles, in an order common to all sets, a set of ``n`` must show.

    Two sets of the similarity share a shingle between the first number of
    the smaller set and the second number of the larger one.
    """
    return n + 1 + -2 * percent * n // (100 + percent), n + 1 + -percent * n // 100


def common_shingles(texts: DataFrame, shingle: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that most documents share, and in how many each occurs."""

    @F.arrow_udf("array<long>")
    def hashes(column: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for run in text_chunks(column) for s in shingle_sets(run, shingle)],
                        pa.list_(pa.int64()))

    counts = texts.select(F.explode(hashes("text")).alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    counts.where(F.col("n") > RARE).write.parquet(f"{folder}/common")
    counts, least = texts.sparkSession.read.parquet(f"{folder}/common"), RARE
    while counts.where(F.col("n") > least).count() > COMMON:
        least *= 2
    rows = counts.where(F.col("n") > least).toArrow()
    tokens = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy()[order]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For every bucket of a set's shingles whether it holds an odd number; about eight buckets a shingle."""
    size = 1 << max(6, (8 * len(shingles)).bit_length() - 1)
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8))


def can_reach(left: Column, right: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether two sets may have the similarity: each bucket of unlike parity holds a shingle of only one of them."""

    @F.arrow_udf("boolean")
    def possible(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        out = []
        for x, y, size in zip(a, b, (n.to_numpy() + m.to_numpy()).tolist()):
            x, y = np.frombuffer(x.as_py(), np.uint8), np.frombuffer(y.as_py(), np.uint8)
            width = min(len(x), len(y))
            x, y = (np.bitwise_xor.reduce(v.reshape(-1, width), axis=0) for v in (x, y))
            out.append((100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * size)
        return pa.array(out, pa.bool_())

    return possible(left, right, n, m)


def rarest_shingles(text: Column | str, shingle: int, percent: int, common) -> Column:
    """Parity bits and first shingles of each text, rarest first, with their places and whether a smaller set shows them."""
    kind = pa.list_(pa.struct([("token", pa.int64()), ("place", pa.int32()), ("short", pa.bool_())]))

    @F.arrow_udf("bits binary, first array<struct<token:long,place:int,short:boolean>>")
    def rarest(texts: pa.Array) -> pa.Array:
        tokens, counts = common.value
        out, bits = [], []
        for run in text_chunks(texts):
            for own in shingle_sets(run, shingle):
                short, long = prefix_lengths(len(own), percent)
                seen = np.zeros(len(own), np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
                    seen = np.where(tokens[at] == own, counts[at], 0)
                first = own[np.lexsort((own, seen))[:long]].view(np.int64).tolist()
                out.append([{"token": t, "place": i, "short": i < short} for i, t in enumerate(first)])
                bits.append(parity_bits(own).tobytes())
        return pa.StructArray.from_arrays([pa.array(bits, pa.binary()), pa.array(out, kind)], names=["bits", "first"])

    return rarest(text)


def remaining_pairs(texts: DataFrame, shingle: int, percent: int, folder: str) -> DataFrame:
    """All pairs of different components that can reach the similarity.

    ``texts`` has ``node``, ``text``, ``n_shingles`` and ``component``.
    Two sets meet in a shared shingle only where both still have enough
    shingles behind it, so members of a large family, which share the
    common shingles of their template but not their own rare ones, do not
    meet at all.  Shingles that two sets share up to the last such place are
    counted, and those behind it bound what else they can share; parity bits
    of the whole sets rule out most of what is left.
    """
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, shingle, folder))
    texts.select("node", "component", F.col("n_shingles").alias("n"),
                 rarest_shingles("text", shingle, percent, common).alias("s")).select(
        "node", "component", "n", "s.*").write.parquet(f"{folder}/rarest")
    sets = texts.sparkSession.read.parquet(f"{folder}/rarest")
    shown = sets.select("node", "component", "n", F.inline("first"))
    a, b = shown.where("short").alias("a"), shown.alias("b")
    met = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.component") != F.col("b.component"))
                 & (F.struct("a.n", "a.node") < F.struct("b.n", "b.node"))
                 & ((100 + percent) * F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
                    >= percent * (F.col("a.n") + F.col("b.n"))))
    shared = met.groupBy(F.col("a.node").alias("node"), F.col("b.node").alias("hub"), F.col("a.n").alias("n"),
                         F.col("b.n").alias("m")).agg(
        F.count("*").alias("shared"), F.max("a.place").alias("i"), F.max("b.place").alias("j"))
    most = F.col("shared") + F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) - 1
    return (shared.where((100 + percent) * most >= percent * (F.col("n") + F.col("m")))
            .join(sets.select("node", "bits"), "node").join(sets.select(F.col("node").alias("hub"), F.col("bits").alias("bits2")), "hub")
            .where(can_reach(F.col("bits"), F.col("bits2"), F.col("n"), F.col("m"), percent)).select("node", "hub"))


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each member of a band group with the group's hub.

    ``members`` has ``band``, ``node``, ``score`` and ``component``.  The
    hub is the best-scored member; members already in its component need
    no pair.
    """
    hubs = members.groupBy("band").agg(F.max(F.struct("score", (-F.col("node")).alias("node"), "component")).alias("hub"))
    return (members.join(hubs, "band").where(F.col("component") != F.col("hub.component"))
            .select("node", (-F.col("hub.node")).alias("hub")).distinct())


def group_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over such pairs) and ``kept`` (whether that is the row's own
    id), one row per input row.  Rows with one ``doc_id`` are one document.
    A null text, a text without words and a null id are linked with
    nothing; a null id has a null component and is kept.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "near-duplicates", uuid.uuid4().hex[:12])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(documents.select("doc_id", sketch("text", shingle).alias("s")).select("doc_id", "s.*"), "sketches")
    usable = sketches.where("set_id is not null and doc_id is not null")
    # Equal sets: every document hangs on the smallest id of its set.
    sets = stored(usable.groupBy("set_id").agg(F.min("doc_id").alias("node")), "sets")
    copies = usable.select("doc_id", "set_id").join(sets, "set_id").where("doc_id <> node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    nodes = usable.join(sets.select("set_id", F.col("node").alias("doc_id")), ["set_id", "doc_id"], "left_semi")
    bands = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "band").distinct(), "members")
    scores = members.groupBy("node").agg(F.sum("size").alias("score"))
    members = stored(members.select("band", "node").join(scores, "node"), "scored")

    registers_of = nodes.join(scores, nodes["doc_id"] == scores["node"], "left_semi").select(
        F.col("doc_id").alias("node"), "registers", "n_shingles").dropDuplicates(["node"])
    texts = documents.select(F.col("doc_id").alias("node"), "text").join(scores, "node", "left_semi").dropDuplicates(["node"])
    links = stored(copies.distinct(), "copies")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(texts, "node").join(texts.select(F.col("node").alias("hub"), F.col("text").alias("text2")), "hub")
        return stored(both.where(alike(F.col("text"), F.col("text2"), shingle, percent)).select(
            F.col("node").alias("a"), F.col("hub").alias("b")), name)

    pairs = stored(hub_pairs(members.withColumn("component", F.col("node"))), "pairs")
    near = (pairs.join(registers_of, "node")
            .join(registers_of.select(F.col("node").alias("hub"), F.col("registers").alias("r2"),
                                      F.col("n_shingles").alias("n2")), "hub")
            .where(estimate("registers", "r2", "n_shingles", "n2") >= percent / 100 - SLACK).select("node", "hub"))
    links = links.union(confirmed(near, "links"))
    # Only documents that share a band with another component can have a pair that was not compared.
    current = (members.select("band", "node").join(connected_components(links), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = current.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(current.join(mixed, "band", "left_semi").select("node", "component").distinct(), "apart")
    if not apart.isEmpty():
        rest = texts.join(apart, "node").join(registers_of.select("node", "n_shingles"), "node")
        links = links.union(confirmed(stored(remaining_pairs(rest, shingle, percent, folder), "rest"), "further"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
