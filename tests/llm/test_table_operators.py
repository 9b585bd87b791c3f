"""Shared lines, near duplicates, benchmark leaks and URL rules against plain recomputation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm import benchmark_leaks, line_runs, near_duplicates, url_rules
from tessera.operators import components


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_shared_lines_stay_in_the_largest_document_only(spark):
    shared, rare = "A line that very many documents share, again", "a line of forty characters, held by a few only"
    rows = [(i, f"{'  ' + shared.upper() if i % 2 else shared}\nown {i}\n" + (rare if i < 4 else ""), "x") for i in range(12)]
    rows += [(20, None, "x"), (21, "", None), (None, shared, "x"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_runs.drop_shared_lines(docs).collect()}
    want = {(i, t if i == 11 else t.split("\n", 1)[1], 3, int(i < 11)) for i, t, _ in rows[:12]}
    assert got == want | {(20, None, 1, 0), (21, "", 1, 0), (None, shared, 1, 0)}
    assert line_runs.drop_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_keep_columns_of_any_name_and_equal_a_plain_count(spark):
    rng = random.Random(12)
    pool = [f"line number {i} is long enough to be looked at, surely" for i in range(30)]
    texts = ["\n".join(rng.choice(pool + ["short"]) for _ in range(rng.randrange(1, 5))) for _ in range(60)]
    holders = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders.setdefault(line, set()).add(i)
    want = {i: "\n".join(line for line in text.split("\n") if line == "short" or len(holders[line]) < 5 or max(holders[line]) == i)
            for i, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "v", "g", "a") for i, t in enumerate(texts)],
                                 "doc_id long, text string, version string, gone string, at string")
    got = line_runs.drop_shared_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == want and {(r.version, r.gone, r["at"]) for r in got} == {("v", "g", "a")}


def test_near_duplicates_equal_exact_components(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = words(rng, 120)
        for copy in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(copy % 4):
                text[rng.randrange(len(text))] = "changed"
            texts.append(" ".join(text))
    texts += [texts[0], texts[0].upper(), "one two", "one two", "", None, " \n"]
    sets = [{tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, 3, 85).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got] == [
        (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_do_not_depend_on_the_hubs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "hub_pairs", lambda members, real=near_duplicates.hub_pairs: real(members).limit(0))
    rng = random.Random(6)
    template, texts = words(rng, 200), []
    for _ in range(60):
        own = list(template)
        for at in rng.sample(range(0, 200, 5), 10):
            own[at] = f"own{rng.randrange(10**9)}"
        texts += [" ".join(own), " ".join(own[:-4])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(120)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_benchmark_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([6, 11, 30, 60, 200])] + [(9, "too short"), (10, None)]
    docs = []
    for i, text in items[:5]:
        docs.append((i, " ".join(words(rng, 40) + [text.upper()] + words(rng, 40)), [i]))
    near = items[3][1].split()
    docs.append((5, " ".join(near[1:]), [3]))
    docs += [(6, " ".join(words(rng, 500)), []), (7, None, []), (8, "", []), (9, "too short", [])]
    frame = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {d[0]: d[2] for d in docs}


def test_benchmark_passages_with_missing_words_and_at_document_edges():
    rng = random.Random(9)
    items = [words(rng, 44) for _ in range(40)] + [words(rng, 300)]
    index = benchmark_leaks.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    texts, want = [], []
    for i, item in enumerate(items):
        for passage in (item[4:], item[:-4], item[:2] + ["new"] + item[3:]):
            texts += [" ".join(words(rng, 30) + passage + words(rng, 30)), " ".join(passage + words(rng, 30)),
                      " ".join(words(rng, 30) + passage), " ".join(passage)]
            want += [[i]] * 4
        texts += [" ".join(item[8:]), " ".join(item[:-8]), " ".join(item[:len(item) // 2])]
        want += [[i], [i], []]
    assert [sorted(found) for found in index.leaks(texts)] == want
    assert [sorted(found) for text in texts for found in index.leaks([text])] == want


def test_url_rules_equal_checking_every_rule(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "a.net/"), ("allow", "deep.a.net/es/x")]
    hosts = ["example.com", "WWW.example.com", "x.www.example.com", "badexample.com", "a.net", "deep.a.net", "b.net", "org", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/es/xy?q=/en/", "/es/#/en/")] + [None, "", "no scheme"]
    pages = spark.createDataFrame([(i, u, "kept", "replaced") for i, u in enumerate(urls)],
                                  "page_id long, url string, page string, rule string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).orderBy("page_id").collect()
    for row, url in zip(got, urls, strict=True):
        rest = (url or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host):].split("?")[0].split("#")[0]
        fits = [(len(r), r, v) for v, r in rules for h in [r.partition("/")[0]]
                if ("." + host.lower()).endswith("." + h) and path.startswith(r[len(h):])]
        want = max(fits)[1:] if fits else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict, row.page) == (host.lower(), path, *want, "kept")
