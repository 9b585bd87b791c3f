"""Linked vectors, whitening and the manifest against plain recomputation."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tessera.llm import lattice_neighbours, merkle_manifest, whitening

NAN, INF = float("nan"), float("inf")
ODD_VECTORS = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [NAN], [1.0] * 15 + [INF]]


def brute_links(vectors: dict, limit: float) -> dict:
    """Links and smallest reachable id of every vector, pair by pair."""
    ids = list(vectors)
    x = np.array([vectors[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= limit
    label = np.array(ids)
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            return {i: (int(row.sum()) - 1, int(c)) for i, row, c in zip(ids, linked, label)}
        label = least


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = [rng.normal(size=16) for _ in range(30)]
    # Tight groups, one of them large, and a chain of which each vector is linked only with its neighbours.
    x += [c + rng.normal(size=16) * 0.06 for c in x[:4] for _ in range(12)] + [x[5] + rng.normal(size=16) * 0.1 for _ in range(150)]
    a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    x += [np.cos(t) * a + np.sin(t) * b for t in np.arange(8) * 0.3]
    x += [x[0], x[5], x[5], 3 * x[7]]
    vectors = {i: [float(v) for v in row] for i, row in enumerate(x)}
    rows = list(vectors.items()) + [(1000 + i, v) for i, v in enumerate(ODD_VECTORS)]
    rows += [(2000, [1.0]), (None, vectors[0]), (None, None), rows[0]]
    table = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<double>, node string")
    got = lattice_neighbours.link_near_vectors(table).collect()
    want = {k: (*v, v[1] == k) for k, v in brute_links(vectors, 0.9).items()}
    want |= {i: (0, i, True) for i in [*range(1000, 1000 + len(ODD_VECTORS)), 2000]}
    assert {r.vec_id: tuple(r)[1:] for r in got if r.vec_id is not None} == want
    assert [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None, True)] * 2
    assert len(got) == len(want) + 2
    assert lattice_neighbours.link_near_vectors(table.limit(0)).count() == 0


def test_most_pairs_at_the_limit_are_found():
    rng = np.random.default_rng(5)
    a, other = rng.normal(size=(2, 4000, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * other / np.linalg.norm(other, axis=1, keepdims=True)
    n = lattice_neighbours.NEIGHBOURS
    seen_a, seen_b = (lattice_neighbours.cells(v, n) for v in (a, b))
    own_a, own_b = (v[:, ::n + 1] for v in (seen_a, seen_b))
    met = [bool(set(p) & set(q) or set(r) & set(s)) for p, q, r, s in zip(seen_a, own_b, own_a, seen_b)]
    assert np.mean(met) > 0.9


def test_nearest_lattice_points_have_no_closer_neighbour():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    points = lattice_neighbours.nearest_lattice_points(x)
    steps = lattice_neighbours.lattice_neighbours()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps ** 2).sum(1), 2)
    own = ((x - points) ** 2).sum(1)
    assert (own <= ((x[:, None] - points[:, None] - steps) ** 2).sum(2).min(1) + 1e-9).all() and own.max() <= 1 + 1e-9


def test_whitening_equals_the_plain_covariance(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))).tolist()
    vectors += [vectors[3], [1e6, -1e6, 0.0, 0.0, 1e6]]
    rows = list(enumerate(vectors)) + [(1000 + i, v) for i, v in enumerate(ODD_VECTORS)] + [(None, vectors[0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n int")
    got = whitening.whiten_embeddings(table, components=3).collect()
    grid = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in enumerate(vectors)}
    fit = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted({r.vec_id for r in got if r.vec_id is not None}) == list(grid)
    assert len(got) == 3 * (len(grid) + 1)
    for row in got:
        x = grid[row.vec_id or 0]
        e, part = values[-row.component], parts[:, -row.component]
        deviation = sum((n * int(v) - int(s)) ** 2 for v, s in zip(x, sums))
        assert row.n == n and row.deviation == (deviation if deviation < 2 ** 63 else None)
        assert abs(row.whitened) == pytest.approx(abs((x - sums / n) @ part / np.sqrt(e)), rel=1e-4, abs=1e-4)
        assert row.explained == pytest.approx(e / values.sum(), rel=1e-6) and row.identity_error < 1e-4


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whitening.whiten_embeddings(same).collect()} == {
        (1, 0, None, None, None)}
    assert whitening.whiten_embeddings(same.limit(0)).count() == 0
    assert whitening.whiten_embeddings(same.withColumn("embedding", same["embedding"].cast("array<double>")).where("vec_id > 5")).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree_of(digests: list, fan_out: int) -> tuple[str, list]:
    """Root of a list of digests, and for each of them its siblings as (left, right) from the bottom up."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + fan_out] for i in range(0, len(digests), fan_out)]
        for way, i in zip(ways, at):
            run, slot = runs[i // fan_out], i % fan_out
            way.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        at = [i // fan_out for i in at]
        digests = [sha("".join(run)) for run in runs]
    return digests[0], ways


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_plain_trees(spark, fan_out):
    rows = [(i, "big", "en", i, f"text {i}\nmore") for i in range(50)]
    rows += [(100, None, None, None, None), (101, "é", "en", 3, ""), (102, "z", "en", 3, "a\n"), (103, "z", "xx", 1, "né\n")]
    rows += [rows[7], (None, "z", "en", 1, "no id")]
    changed = {3: "text 3more", 103: "né"}
    docs = spark.createDataFrame([(*r, changed.get(r[0], r[4]), "own") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, copy string, tree string")
    got = merkle_manifest.verify_copy(docs, "copy", fan_out).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf for *_, leaf, _ in sorted(groups[s])], fan_out) for s in order}
    root, tops = tree_of([trees[s][0] for s in order], fan_out)
    want = []
    for source, top in zip(order, tops):
        for (*_, leaf, row), way in zip(sorted(groups[source]), trees[source][1]):
            want.append((str(row[0]), leaf, trees[source][0], root, "".join(a + b for a, b in way + top), row[0] not in changed))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof, r.verified) for r in got) == sorted(want)
    assert all((r.folded_root == r.root) == r.verified for r in got)
    assert merkle_manifest.verify_copy(docs.limit(0), "copy", fan_out).count() == 0
    one = merkle_manifest.verify_copy(docs.where("doc_id = 101"), "copy", fan_out).first()
    assert (one.leaf, one.proof, one.verified) == (one.root, "", True)
