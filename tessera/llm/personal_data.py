"""Personal data in text: fixed patterns, and a semi-Markov conditional random field for looser forms.

E-mail and IP addresses, card and phone numbers in standard notation are
found by pattern.  Around other digit groups and spelled-out addresses, the
field scores whole candidate spans of up to eight words (their shape, digit
counts, check digits and the word before) and dynamic programming chooses
boundaries and types together.  It learns from the spans that the patterns
find in a bounded sample, also rewritten in looser notation: a phone
number without its plus sign, an address with "at" and "dot".

Spans are counted in code points, with exclusive ends.  Null and empty
texts have none.  Found spans of the field never touch those of a pattern.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import MAX_CHARS, thin_out

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WORD = re.compile(r"\S+")
TRIGGER = re.compile(r"[0-9][0-9().\x20-]{5,}[0-9]|\w\x20at\x20\S+\x20dot\x20", re.ASCII)
HINTS = {"phone": "phone", "tel": "phone", "call": "phone", "mobile": "phone", "fax": "phone",
         "mail": "email", "email": "email", "e-mail": "email", "contact": "email", "card": "card", "ip": "ip"}
EDGES = ".,;:!?\"'<>[]{}|*#$%&"

MAX_WORDS = 8      # longest candidate span
CONTEXT = 4        # words around a trigger
OTHER = 0          # label of words outside of spans; label k stands for KINDS[k - 1]
MARGIN = 5.0       # log-odds that a found span must have over leaving its words alone

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def email_spans(text: str) -> list[Span]:
    """Leftmost e-mail addresses that do not overlap, searched outwards from every ``@``."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, last := domain.end()))
        else:
            last = at
        at = text.find("@", at + 1)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans in standard notation, by start and kind."""
    found = email_spans(text)
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
                  if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def span_features(words: list[str], start: int, end: int) -> list[str]:
    """What the whole candidate span looks like, and the word before it."""
    text = " ".join(words[start:end]).strip(EDGES)
    digits = digits_of(text)
    shape = re.sub("[0-9]+", lambda m: f"9{min(len(m[0]), 5)}", re.sub(r"[^\W\d_]+", "a", text))
    before = words[start - 1].strip(EDGES).lower() if start else ""
    groups = re.findall("[0-9]+", text)
    return [f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"words {end - start}", f"groups {len(groups)}",
            f"letters {bool(re.search(r'[^\W\d_]', text))}", f"hint {HINTS.get(before, '')}",
            f"check {len(digits) >= 12 and luhn(digits)}",
            f"byte {len(groups) == 4 and all(int(g[:4]) <= 255 for g in groups)}",
            f"spelled {' at ' in text and ' dot ' in text}"]


@dataclass
class SpanField:
    """Weights of the whole-span features, by label, and of neighbouring labels."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    follow: np.ndarray = field(default_factory=lambda: np.zeros((len(KINDS) + 1, len(KINDS) + 1)))

    def scores(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """Score of every candidate span and label; words outside of spans stand alone and score 0."""
        out = {}
        none = np.zeros(len(KINDS) + 1)
        for start in range(len(words)):
            for end in range(start + 1, min(len(words), start + MAX_WORDS) + 1):
                score = sum((self.weights.get(f, none) for f in span_features(words, start, end)), none.copy())
                score[OTHER] = 0.0 if end == start + 1 else -np.inf
                out[start, end] = score
        return out

    def best(self, words: list[str]) -> list[tuple[int, int, int]]:
        """The likeliest labelled spans (start, end, label), all words considered together."""
        scores, n = self.scores(words), len(words)
        value = np.full((n + 1, len(KINDS) + 1), -np.inf)
        value[0, OTHER] = 0
        back = {}
        for end in range(1, n + 1):
            for start in range(max(0, end - MAX_WORDS), end):
                step = value[start][:, None] + self.follow + scores[start, end]
                before = step.argmax(0)
                for label in np.flatnonzero(step.max(0) > value[end]):
                    value[end, label] = step[before[label], label]
                    back[end, label] = start, before[label]
        out, at, label = [], n, int(value[n].argmax())
        while at:
            start, before = back[at, label]
            if label != OTHER and scores[start, at][label] >= MARGIN:
                out.append((start, at, int(label)))
            at, label = start, before
        return out[::-1]

    def learn(self, words: list[str], spans: list[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled word sequence."""
        scores, n, labels = self.scores(words), len(words), len(KINDS) + 1
        forward, backward = np.full((n + 1, labels), -np.inf), np.full((n + 1, labels), -np.inf)
        forward[0, OTHER], backward[n] = 0, 0
        for end in range(1, n + 1):
            steps = [forward[s][:, None] + self.follow + scores[s, end] for s in range(max(0, end - MAX_WORDS), end)]
            forward[end] = np.logaddexp.reduce(np.concatenate(steps), axis=0)
        for start in range(n - 1, -1, -1):
            steps = [self.follow + scores[start, e] + backward[e] for e in range(start + 1, min(n, start + MAX_WORDS) + 1)]
            backward[start] = np.logaddexp.reduce(np.concatenate(steps, axis=1), axis=1)
        total = backward[0, OTHER]
        gold = {(s, e): label for s, e, label in spans}
        inside = {i for s, e, _ in spans for i in range(s, e)}
        gold.update({(i, i + 1): OTHER for i in range(n) if i not in inside})
        before, follow = OTHER, np.zeros_like(self.follow)
        for _, label in sorted(gold.items()):
            follow[before, label] += 1
            before = label
        for (start, end), score in scores.items():
            share = np.exp(forward[start][:, None] + self.follow + score + backward[end] - total)
            follow -= share
            error = -share.sum(0)
            if (start, end) in gold:
                error[gold[start, end]] += 1
            if np.abs(error[1:]).max() > 1e-4:
                for name in span_features(words, start, end):
                    self.weights[name] = self.weights.get(name, 0) + rate * error
        self.follow += rate * follow


def overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """Tells whether a range overlaps any of the spans, which are sorted by start."""
    starts = [start for start, _, _ in spans]
    reach = list(accumulate((end for _, _, end in spans), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def free_ranges(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """The parts of a text between the given spans, which are sorted by start."""
    out, at = [], 0
    for start, _, end in taken:
        if start > at:
            out.append((at, start))
        at = max(at, end)
    return [*out, (at, len(text))]


def zones(text: str, taken: list[Span]) -> list[list[tuple[int, int]]]:
    """Word bounds around digit groups and spelled-out addresses, within what no pattern has taken."""
    out = []
    for low, high in free_ranges(text, taken):
        hits = [m.span() for m in TRIGGER.finditer(text, low, high)]
        if not hits:
            continue
        words = [m.span() for m in WORD.finditer(text, low, high)]
        ends = np.array([e for _, e in words])
        last = -1
        for start, end in hits:
            first = max(0, int(np.searchsorted(ends, start, "right")) - CONTEXT)
            stop = min(len(words), int(np.searchsorted(ends, end)) + 1 + CONTEXT)
            if first < last:
                out[-1].extend(words[last:stop])
            else:
                out.append(words[first:stop])
            last = max(last, stop)
    return out


def all_spans(text: str, model: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that only the field finds."""
    base = pattern_spans(text)
    overlaps, added = overlap_test(base), []
    for bounds in zones(text, base):
        words = [text[s:e] for s, e in bounds]
        for first, last, label in model.best(words):
            start, end = bounds[first][0], bounds[last - 1][1]
            while start < end and text[start] in EDGES:
                start += 1
            while end > start and text[end - 1] in EDGES:
                end -= 1
            if start < end and not overlaps(start, end):
                added.append((start, label - 1, end))
    return base, added


def loosened(span: str, kind: int) -> list[str]:
    """The same fact in looser notations, if the kind has any."""
    if kind == 3:
        short = span.partition(" ")[2]
        return [span.lstrip("+"), *([short, short.replace("(", "").replace(")", "")] if short else [])]
    return [span.replace("@", " at ").replace(".", " dot ")] if kind == 0 else []


def training_sequences(texts: list[str]) -> list[tuple[list[str], list[tuple[int, int, int]]]]:
    """Labelled word sequences around the spans of the patterns, as written and loosened, and around other digits."""
    out = []
    for text in texts:
        spans = pattern_spans(text)
        for start, kind, end in spans:
            left, right = text[:start].split()[-CONTEXT:], text[end:].split()[:CONTEXT]
            if text[start - 1:start].strip() or text[end:end + 1].strip():
                continue
            for form in (text[start:end], *loosened(text[start:end], kind)):
                if len(inner := form.split()) <= MAX_WORDS and not pattern_spans(" ".join(left + right)):
                    out.append((left + inner + right, [(len(left), len(left) + len(inner), kind + 1)]))
        for bounds in zones(text, spans):
            out.append(([text[s:e] for s, e in bounds][:4 * CONTEXT], []))
    return out


def learn_field(documents: DataFrame, sample: int = 1000, sequences: int = 600, epochs: int = 4) -> SpanField:
    """Train on up to ``sequences`` word sequences from about ``sample`` documents that hold digits or addresses."""
    rows = documents.where(F.col("text").rlike("[0-9]{3}|@") & (F.length("text") <= MAX_CHARS)).select(
        "doc_id", "text", F.lit(1).alias("any"))
    texts = thin_out(rows, "doc_id", "any", sample).select("text").limit(2 * sample).toArrow()["text"].to_pylist()
    return train(training_sequences(sorted(texts)), sequences, epochs)


def train(examples: list[tuple[list[str], list[tuple[int, int, int]]]], sequences: int, epochs: int) -> SpanField:
    """Fit the field on an even share of each kind of example."""
    rng = np.random.default_rng(1)
    by_kind = defaultdict(list)
    for i in rng.permutation(len(examples)):
        by_kind[examples[i][1][0][2] if examples[i][1] else OTHER].append(examples[i])
    chosen = [e for found in by_kind.values() for e in found[:sequences // max(1, len(by_kind))]]
    model = SpanField()
    for epoch in range(epochs):
        for i in rng.permutation(len(chosen)):
            model.learn(*chosen[i], 0.3 / (1 + epoch))
    return model


def find_personal_data(spark: SparkSession, text: Column | str, model: SpanField) -> Column:
    """``struct<base, added>`` of a text column: arrays of (start, kind, end), kinds numbered as in ``KINDS``."""
    shared = spark.sparkContext.broadcast(model)
    spans = "array<struct<start:int,kind:int,end:int>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"base {spans}, added {spans}")
    def spans_of(texts: pa.Array) -> pa.Array:
        found = [all_spans(t.as_py() or "", shared.value) for t in texts]
        sides = [pa.array([[dict(zip(("start", "kind", "end"), s)) for s in f[i]] for f in found], kind) for i in (0, 1)]
        return pa.StructArray.from_arrays(sides, names=["base", "added"])

    return spans_of(text)
