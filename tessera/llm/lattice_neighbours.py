"""Near-duplicate embeddings by lattice hashing.

Random projections place every unit vector in eight-dimensional spaces, one
per table.  Its cell in a table is the nearest point of the E8 lattice, the
densest packing of eight dimensions; it also looks into the neighbouring
cells that it lies closest to.  Vectors that meet in a cell are candidates,
and the cosine in double precision decides.

Large groups of near copies are never compared pair by pair.  A vector
within half the allowed angle of a leader joins the leader's ball; all
members of a ball are linked, because angles on the sphere keep the triangle
inequality.  The same inequality settles most links between two balls,
taken in shells by distance from their leaders.  Only shells whose links
stay open are compared member by member.  So the work follows the number of
vectors, and the numbers of links are still those of all pairs.

With the default eight tables a pair at a cosine of 0.9 meets in 95 % of
cases, one at 0.925 in over 99 %.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from tessera.llm.text_arrays import mix
from tessera.operators.components import connected_components
from tessera.session import new_scratch_folder

TABLES = 8
NEIGHBOURS = 4     # cells looked into around the own one
FINENESS = 7.0     # lattice steps per unit of length, for 64 dimensions; grows with their square root
SHELLS = 8
SIGN_BITS = 128
EPSILON = 1e-6     # radians; angles this close to a bound are compared exactly


@functools.cache
def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    pairs = [np.eye(8)[i] * s + np.eye(8)[j] * t
             for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [np.array(signs) / 2 for signs in itertools.product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(pairs + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: where the sum is odd, the worst rounded entry goes the other way."""
    points = np.rint(x)
    odd = np.flatnonzero(points.sum(1) % 2)
    rest = x[odd] - points[odd]
    worst = np.abs(rest).argmax(1)
    points[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return points


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points of eight-dimensional rows: the better of the even points and their copy moved by 1/2."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


@functools.cache
def _directions(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Projections of all tables, their offsets, and the normals of the sign bits; the same on every machine."""
    rng = np.random.default_rng(dimensions)
    columns = []
    while sum(c.shape[1] for c in columns) < 8 * TABLES:
        q, r = np.linalg.qr(rng.normal(size=(dimensions, min(dimensions, 8 * TABLES))))
        columns.append(q * np.sign(np.diag(r)))
    scale = FINENESS * math.sqrt(dimensions / 64)
    return (np.concatenate(columns, 1)[:, :8 * TABLES] * scale, rng.random(8 * TABLES),
            rng.normal(size=(dimensions, SIGN_BITS)))


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as rows of length 1, in double precision, padded with zeros; also their lengths."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(lengths, default=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, keepdims=True, initial=np.finfo(float).tiny)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True)).clip(np.finfo(float).tiny), lengths


def _keys(points: np.ndarray, tables: np.ndarray, dimensions: int) -> np.ndarray:
    keys = mix(tables.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(dimensions))
    for column in np.rint(2 * points).astype(np.int64).view(np.uint64).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def cells(units: np.ndarray, neighbours: int) -> np.ndarray:
    """Keys of every vector's own cell in each table, each followed by its nearest ``neighbours``."""
    projections, offsets, _ = _directions(units.shape[1])
    x = (units @ projections + offsets).reshape(-1, 8)
    own = nearest_lattice_points(x)
    points = own[:, None]
    if neighbours:
        steps = lattice_neighbours()
        nearest = np.argpartition(-((x - own) @ steps.T), neighbours, 1)[:, :neighbours]
        points = np.concatenate((points, points + steps[nearest]), 1)
    tables = np.tile(np.repeat(np.arange(TABLES), neighbours + 1), len(units))
    return _keys(points.reshape(-1, 8), tables, units.shape[1]).reshape(len(units), -1)


def cell_keys(vector: Column | str, neighbours: int) -> Column:
    """Keys of a vector's cells in all tables."""

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        units, lengths = unit_rows(vectors)
        out = np.zeros((len(units), TABLES * (neighbours + 1)), np.int64)
        for length in np.unique(lengths):
            rows = lengths == length
            out[rows] = cells(units[rows, :length], neighbours)
        return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), out.shape[1]).cast(pa.list_(pa.int64()))

    return keys(vector)


@F.arrow_udf(StructType().add("first", LongType()).add("second", LongType()))
def sign_bits(vectors: pa.Array) -> pa.Array:
    """On which side of 128 random planes a vector lies; the share of unlike bits estimates an angle."""
    units, lengths = unit_rows(vectors)
    out = np.zeros((len(units), 2), np.int64)
    for length in np.unique(lengths):
        rows = lengths == length
        sides = units[rows, :length] @ _directions(int(length))[2] > 0
        out[rows] = np.packbits(sides, axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["first", "second"])


def may_lie_within(a: str, b: str, angle: Column) -> Column:
    """Whether the sign bits under two names allow an angle; misses about three in a million such pairs."""
    share = F.least(angle / math.pi, F.lit(0.5))
    unlike = sum(F.bit_count(F.col(f"{a}.{word}").bitwiseXOR(F.col(f"{b}.{word}"))) for word in ("first", "second"))
    return unlike <= SIGN_BITS * share + 4.5 * F.sqrt(SIGN_BITS * share * (1 - share))


@F.arrow_udf(DoubleType())
def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    """Cosine of two vectors in double precision; -1 if their lengths differ."""
    (a, n), (b, m) = unit_rows(left), unit_rows(right)
    width = min(a.shape[1], b.shape[1])
    return pa.array(np.where(n == m, np.einsum("ij,ij->i", a[:, :width], b[:, :width]).clip(-1, 1), -1.0))


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: not null, not all zero, only finite entries."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~bad & F.exists(v, lambda c: c != 0), F.lit(False))


class _Linker:
    """The steps of one run; every step is a table on shared storage."""

    def __init__(self, vectors: DataFrame, cosine_limit: float):
        self.spark, self.limit = vectors.sparkSession, cosine_limit
        self.widest = math.acos(cosine_limit)
        self.folder = new_scratch_folder(self.spark, "lattice")
        twin = F.when(usable("embedding"), F.struct(F.xxhash64("embedding").alias("x"),
                                                    F.xxhash64(F.lit(1), "embedding").alias("y")))
        self.rows = vectors.where("vec_id is not null").select("vec_id", "embedding", twin.alias("twin"))

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def distinct_vectors(self) -> None:
        """One node per distinct vector, named by the smallest id that has it, with the number of ids."""
        self.ids = self.store(self.rows.groupBy("vec_id").agg(F.min("twin").alias("twin")), "ids")
        self.firsts = self.store(self.ids.where("twin is not null").groupBy("twin").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")), "firsts")
        own = self.rows.join(self.firsts.withColumnRenamed("node", "vec_id"), ["vec_id", "twin"]).dropDuplicates(["vec_id"])
        self.nodes = self.store(own.select(F.col("vec_id").alias("node"), "copies", "embedding", sign_bits("embedding").alias("bits")), "nodes")
        self.vectors = self.nodes.select("node", "embedding")

    def measured(self, pairs: DataFrame, a: str, b: str) -> DataFrame:
        """Add the cosine of the nodes in two columns."""
        return (pairs.join(self.vectors.select(F.col("node").alias(a), F.col("embedding").alias("_a")), a)
                .join(self.vectors.select(F.col("node").alias(b), F.col("embedding").alias("_b")), b)
                .withColumn("cosine", cosine("_a", "_b")).drop("_a", "_b"))

    def close_to(self, pairs: DataFrame) -> DataFrame:
        """Pairs ``(node, leader)`` within half the widest angle, with their angle."""
        near = self.measured(pairs, "node", "leader").withColumn("angle", F.acos("cosine")).drop("cosine")
        return near.where(F.col("angle") <= self.widest / 2 - EPSILON)

    def gather_balls(self) -> None:
        """Give every node a leader within half the widest angle; a node without one leads itself."""
        homes = self.nodes.select("node", "bits", F.explode(cell_keys("embedding", 0)).alias("cell"))
        first = self.store(homes.groupBy("cell").agg(F.min(F.struct("node", "bits")).alias("first"), F.count("*").alias("n"))
                           .where("n > 1"), "first-of-cells")
        met = homes.join(first, "cell").where(F.col("node") != F.col("first.node")).where(
            may_lie_within("bits", "first.bits", F.lit(self.widest / 2)))
        near = self.store(self.close_to(met.select("node", F.col("first.node").alias("leader")).distinct()), "near")
        followers = near.select(F.col("node").alias("leader")).distinct()
        direct = self.store(near.join(followers, "leader", "left_anti").groupBy("node").agg(
            F.min(F.struct("leader", "angle")).alias("v")).select("node", "v.*"), "direct")
        # The others only met followers; the leaders of these may be close enough.
        others = near.join(direct.select("node"), "node", "left_anti").select("node", F.col("leader").alias("follower"))
        second = others.join(direct.select(F.col("node").alias("follower"), "leader"), "follower").select("node", "leader").distinct()
        led = direct.union(self.close_to(second).groupBy("node").agg(F.min(F.struct("leader", "angle")).alias("v")).select("node", "v.*"))
        width = self.widest / 2 / SHELLS
        self.members = self.store(self.nodes.select("node", "copies").join(led, "node", "left").select(
            "node", "copies", F.coalesce("leader", "node").alias("leader"), F.coalesce("angle", F.lit(0.0)).alias("angle"))
            .withColumn("shell", F.ceil(F.col("angle") / width).cast("int")), "members")
        self.shells = self.store(self.members.groupBy("leader", "shell").agg(
            F.sum("copies").alias("n"), F.min("angle").alias("low"), F.max("angle").alias("high")), "shells")

    def meeting_balls(self) -> DataFrame:
        """Pairs of balls of which a member looks into a cell that holds a member of the other."""
        radius = self.shells.groupBy("leader").agg(F.max("high").alias("radius"))
        leaders = self.store(radius.join(self.nodes.select(F.col("node").alias("leader"), "bits"), "leader"), "leaders")
        led = self.nodes.select("node", "embedding").join(self.members.select("node", "leader"), "node").join(leaders, "leader")
        seen = led.select("leader", "bits.*", "radius", F.posexplode(cell_keys("embedding", NEIGHBOURS)).alias("at", "cell"))
        seen = seen.groupBy("cell", "leader").agg(
            F.min(F.col("at") % (NEIGHBOURS + 1)).alias("at"), *[F.max(c).alias(c) for c in ("first", "second", "radius")])
        # Both sides are the same table, so that it is sorted into cells once; one of the two must live in the cell.
        a, b = seen.alias("a"), seen.alias("b")
        met = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.leader") < F.col("b.leader"))
                     & ((F.col("a.at") == 0) | (F.col("b.at") == 0))
                     & may_lie_within("a", "b", F.col("a.radius") + F.col("b.radius") + self.widest))
        pairs = met.select(F.col("a.leader").alias("a"), F.col("b.leader").alias("b")).distinct()
        return self.measured(pairs, "a", "b")

    def settle_links(self) -> None:
        """Count the links between balls, by shells where the angles allow it and by members elsewhere."""
        a = self.shells.select([F.col(c).alias(f"{c}_a") for c in self.shells.columns])
        b = self.shells.select([F.col(c).alias(f"{c}_b") for c in self.shells.columns])
        apart = F.acos("cosine")
        least = F.greatest(apart - F.col("high_a") - F.col("high_b"), F.col("low_a") - apart - F.col("high_b"),
                           F.col("low_b") - apart - F.col("high_a"))
        kinds = self.meeting_balls().join(a, F.col("a") == F.col("leader_a")).join(b, F.col("b") == F.col("leader_b")).withColumn(
            "linked", F.when(apart + F.col("high_a") + F.col("high_b") <= self.widest - EPSILON, True)
            .when(least > self.widest + EPSILON, False))
        kinds = self.store(kinds.where("linked is null or linked").drop("cosine"), "kinds")
        sure, still_open = kinds.where("linked"), kinds.where("linked is null")
        of_shells = sure.select("leader_a", "shell_a", "n_b").union(sure.select("leader_b", "shell_b", "n_a")).toDF(
            "leader", "shell", "n").groupBy("leader", "shell").agg(F.sum("n").alias("from_shells"))
        sides = []
        for side in "ab":
            sides.append(self.members.select(F.col("leader").alias(f"leader_{side}"), F.col("shell").alias(f"shell_{side}"),
                                             F.col("node").alias(f"node_{side}"), F.col("copies").alias(f"copies_{side}")))
        pairs = still_open.select("leader_a", "shell_a", "leader_b", "shell_b").join(
            sides[0], ["leader_a", "shell_a"]).join(sides[1], ["leader_b", "shell_b"])
        found = self.store(self.measured(pairs, "node_a", "node_b").where(F.col("cosine") >= self.limit), "found")
        of_members = found.select("node_a", "copies_b").union(found.select("node_b", "copies_a")).toDF("node", "n").groupBy(
            "node").agg(F.sum("n").alias("from_members"))
        self.groups = connected_components(sure.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b")).union(
            found.select("leader_a", "leader_b")))
        balls = self.shells.groupBy("leader").agg(F.sum("n").alias("ball"))
        total = F.col("ball") - 1 + F.coalesce("from_shells", F.lit(0)) + F.coalesce("from_members", F.lit(0))
        self.totals = self.store(
            self.members.join(balls, "leader").join(of_shells, ["leader", "shell"], "left").join(of_members, "node", "left")
            .join(self.groups.withColumnRenamed("node", "leader"), "leader", "left")
            .select("node", total.alias("n_links"), F.coalesce("component", "leader").alias("component_id")), "totals")

    def result(self) -> DataFrame:
        per_twin = self.store(self.firsts.join(self.totals, "node").select("twin", "n_links", "component_id"), "twins")
        return self.ids.join(per_twin, "twin", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"))


def link_near_vectors(vectors: DataFrame, cosine_limit: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine_limit``, and group what is linked.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row per id:
    ``n_links`` (other ids linked directly), ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether that is the row's own
    id).  Vectors that are null, empty or zero, or hold null or non-finite
    entries, link with nothing, nor do vectors of different lengths.  Rows
    that repeat an id are one vector; if their vectors differ, one of them
    counts.  Rows without an id stay, link with nothing and are kept.
    """
    linker = _Linker(vectors, cosine_limit)
    linker.distinct_vectors()
    linker.gather_balls()
    linker.settle_links()
    nameless = vectors.where("vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linker.result().union(nameless).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
