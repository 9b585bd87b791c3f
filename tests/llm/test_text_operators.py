"""Encoding, span searches, language and quality on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, credentials, language, personal_data, quality_embeddings, quality_rules

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def texts_frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def odd_texts(n=300):
    rng = random.Random(5)
    letters = "abcdeth étß中😀 \n\t\x85 'srevl0129%! ABC"
    made = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 5, 40, 200]))) for _ in range(n)]
    return [None, "", " ", "it's 's ''s 'll'd've'", "x'", "a" * 5000, "ab" * 900, "\n" * 50, *made]


def test_encoding_equals_the_reference_encoder_and_decodes_back(spark):
    tiktoken = pytest.importorskip("tiktoken")
    codec = byte_pairs.share_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=codec.value.ranks, special_tokens={})
    texts = odd_texts()
    rows = (texts_frame(spark, texts).withColumn("ids", byte_pairs.encode("text", codec))
            .withColumn("back", byte_pairs.decode("ids", codec)).orderBy("doc_id").collect())
    assert [r.ids for r in rows] == [encoder.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.back) for r in rows] == [(t or "").encode() for t in texts]


def test_credentials_by_pattern_and_by_link(spark):
    # All keys and tokens here are made up for the test.
    opaque = "q7Rz" + "k2Wm9" * 5
    texts = [None, "", "no secret: short1", f'token = "{"ab12" * 10}" end', "secret: token: abcdefghijk",
             "éé AKIA" + "Z9" * 8 + f"\n{opaque}\nhttps://db.example.com/x", f"alone {opaque} https://db.example.com/x",
             "AKIA" + "Z9" * 8 + " " * 400 + opaque, " ".join(f"password=value{i:06}" for i in range(300))]
    text = F.coalesce("text", F.lit(""))
    rows = (texts_frame(spark, texts).withColumn("base", credentials.base_spans(text))
            .withColumn("linked", credentials.linked_spans(text, F.col("base"))).orderBy("doc_id").collect())
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in rows:
        t = row.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        assert [tuple(s) for s in row.base] == sorted(want)
    linked = {r.doc_id: [r.text[s.start:s.end] for s in r.linked] for r in rows if r.linked}
    assert linked == {5: [opaque, "https://db.example.com/x"]}


def test_personal_data_patterns_and_learned_spans(spark):
    # Numbers and addresses are made up for the test.
    rng = random.Random(2)
    corpus = [f"call anna on +1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)} for the plan number {i}"
              for i in range(60)] + [f"order {rng.randrange(10**8, 10**9)} has left the house" for _ in range(60)]
    model = personal_data.learn_field(texts_frame(spark, corpus))
    texts = [None, "", "mail a.b@c-d.example.com now", "at 10.0.0.256 or 10.0.0.25.", "pay 4111 1111 1111 1111 today",
             "call anna on (417) 555-1234 for the plan", "nothing here"]
    rows = (texts_frame(spark, texts).select("doc_id", "text", personal_data.find_personal_data(spark, "text", model).alias("v"))
            .orderBy("doc_id").collect())
    base = {r.doc_id: [(personal_data.KINDS[s.kind], r.text[s.start:s.end]) for s in r.v.base] for r in rows if r.v.base}
    assert base == {2: [("email", "a.b@c-d.example.com")], 3: [("ip", "10.0.0.25")], 4: [("card", "4111 1111 1111 1111")]}
    added = {r.doc_id: [r.text[s.start:s.end] for s in r.v.added] for r in rows if r.v.added}
    assert added == {5: ["(417) 555-1234"]}


def test_email_and_ip_patterns_equal_plain_regular_expressions():
    rng = random.Random(4)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice("ab@@..-_ 0019") for _ in range(40))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[1] < 2] == sorted(want)


def test_very_long_runs_take_seconds(spark):
    # Numbers, the address and the key are made up for the test.
    million = 1_000_000
    empty = personal_data.SpanField()
    began = time.monotonic()
    assert personal_data.all_spans("0" * million + ".1.2.3", empty)[0] == [(0, 1, million + 6)]
    assert personal_data.all_spans("0" * million, empty)[0] == []
    assert personal_data.all_spans("a" * million + " b@c.example", empty)[0] == [(million + 1, 0, million + 12)]
    key = "AKIA" + "Z9" * 8
    text = F.concat(F.lit(key), F.repeat(F.concat(F.lit(" "), (F.col("id") + 12345).cast("string")), million // 6))
    rows = spark.range(1).select(text.alias("text")).select(
        credentials.linked_spans(F.col("text"), credentials.base_spans(F.col("text"))).alias("linked"))
    assert rows.first().linked == []
    assert time.monotonic() - began < 60


def test_number_beside_an_address_is_searched():
    text = "call (417) 555-1234 10.0.0.5 now"
    taken = personal_data.pattern_spans(text)
    assert [[text[s:e] for s, e in zone] for zone in personal_data.zones(text, taken)] == [["call", "(417)", "555-1234"]]


def test_long_pieces_with_equal_hashes_are_told_apart():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    codec = byte_pairs.BytePairCodec(ranks)
    # Sums of powers modulo 2**64 cannot tell such a word from its mirror image in a and b.
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    mirror = word.translate(str.maketrans("ab", "ba"))
    ids, lengths = codec.encode_batch([word, mirror])
    data, _ = codec.decode_batch(ids)
    assert data.tobytes().decode() == word + mirror and len(lengths) == 2


def labelled(spark, n=400):
    rng = random.Random(1)
    words = {"en": "the of and with from this that have".split(), "de": "der die und nicht ein auch über schön".split()}
    rows = []
    for i in range(n):
        lang, good = ("en", "de")[i % 2], int(i % 5 > 0)
        text = " ".join(rng.choice(words[lang]) + ("" if good else "%%%") for _ in range(60))
        rows.append((i, text, lang, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_language_on_unseen_texts_and_without_letters(spark):
    docs = labelled(spark)
    model = language.learn_languages(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language.identify(spark, "text", model).alias("v"))
    assert found.where("lang = v.lang_pred and v.score > 0.5 and v.score <= 1").count() == 200
    odd = texts_frame(spark, [None, "", "12 %%"]).select(language.identify(spark, "text", model).alias("v")).select("v.*")
    assert {tuple(r) for r in odd.collect()} == {("und", 0.0)}
    nothing = language.learn_languages(docs.limit(0))
    assert docs.limit(3).select(language.identify(spark, "text", nothing).alias("v")).where("v.lang_pred = 'und'").count() == 3


def test_quality_scores_separate_unseen_texts(spark):
    docs = labelled(spark)
    labels, unseen = docs.where("doc_id < 200").select("doc_id", "quality"), docs.where("doc_id >= 200")
    table = quality_embeddings.learn_quality(docs, labels, 100)
    scored = unseen.withColumn("score", quality_embeddings.quality_score(spark, "text", table))
    assert scored.where("(score >= 0.3) = (quality = 1)").count() == 200
    empty = texts_frame(spark, [None, ""]).select(quality_embeddings.quality_score(spark, "text", table).alias("s"))
    assert all(0 <= r.s <= 1 for r in empty.collect())
    model = quality_rules.learn_rules(docs, labels, 100)
    judged = unseen.withColumn("v", quality_rules.judge(spark, "text", model))
    assert judged.where("not v.base_failed and v.kept = (quality = 1)").count() == 200


def test_text_statistics(spark):
    run = " ".join(f"w{i}" for i in range(8))
    texts = ["", f"{run} x {run}\n<a>\n\n\n<a>\n <a>", "a a a a a a a a a"]
    counts = quality_rules.text_counts(texts)
    assert counts["n_words"].tolist() == [0, 20, 9]
    assert counts["word_chars"].tolist() == [0, 2 * 16 + 1 + 9, 9]
    assert counts["n_symbols"].tolist() == [0, 6, 0]
    assert counts["n_dup_lines"].tolist() == [0, 1, 0]
    assert counts["n_repeat_words"].tolist() == [0, 16, 9]
