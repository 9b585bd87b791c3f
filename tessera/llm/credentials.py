"""Secrets in text: patterns that stand alone, and parts that count only together.

Assignments of passwords and tokens, access key identifiers and long hex
strings are reported wherever they occur.  An opaque string is weak
evidence: it is reported as a secret only with an access identifier in the
same scope, and an endpoint only with both an identifier and a secret.
The parts of a text are sorted by position and joined by one sweep forward
and one back, each remembering where the last part of a kind ended.

Spans are counted in code points, with exclusive ends.  Null and empty
texts have none.  Everything happens within a row, so repeated keys and
rows are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCOPE = 300  # code points between parts that belong together

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
ENDPOINT = r"""(?i:https?)://[^\s"'<>]+"""

#: Order of the kinds in lists of spans.
KINDS = ("assign", "access", "hex", "secret", "endpoint")
BASE_KINDS = 3
SPAN = "struct<start:int,kind:int,end:int>"


def find_spans(text: Column, pattern: str, kind: int, value_group: int | None = None, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind, end).

    With ``value_group``, matches whose group has fewer than ``least``
    characters are dropped after matching; they still take up their text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"),
                         F.transform(value, F.length).alias("value"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = part["size"].isNotNull() & (part["value"] >= least)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
                        .alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda acc: acc["spans"])).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans that count by themselves, by start and kind."""
    return F.array_sort(F.concat(find_spans(text, ASSIGN, 0, 2, 8), find_spans(text, ACCESS, 1),
                                 find_spans(text, HEX, 2)))


def _near(parts: Column, backward: bool) -> Column:
    """Mark each part that has an access identifier, or a secret, within the scope on one side."""
    far = F.lit(2**30 if backward else -2**30)

    def step(acc: Column, p: Column) -> Column:
        def close(name: str) -> Column:
            gap = acc[name] - p["end"] if backward else p["start"] - acc[name]
            return gap <= SCOPE

        edge = p["start"] if backward else p["end"]
        secret = (p["kind"] == 0) | (p["kind"] == 2) | ((p["kind"] == 3) & (close("access") | p["by_access"]))
        marked = F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"),
                          (p["by_access"] | close("access")).alias("by_access"),
                          (p["by_secret"] | close("secret")).alias("by_secret"))
        return F.struct(F.when(p["kind"] == 1, edge).otherwise(acc["access"]).alias("access"),
                        F.when(secret, edge).otherwise(acc["secret"]).alias("secret"),
                        F.array_append(acc["out"], marked).alias("out"))

    out = F.array().cast("array<struct<start:int,kind:int,end:int,by_access:boolean,by_secret:boolean>>")
    start = F.struct(far.alias("access"), far.alias("secret"), out.alias("out"))
    if backward:
        return F.reverse(F.aggregate(F.reverse(parts), start, step, lambda acc: acc["out"]))
    return F.aggregate(parts, start, step, lambda acc: acc["out"])


def linked_spans(text: Column, base: Column) -> Column:
    """Opaque strings and endpoints that complete a credential, as spans of kind secret and endpoint."""
    weak = F.filter(find_spans(text, OPAQUE, 3),
                    lambda w: ~F.exists(base, lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    parts = F.transform(F.array_sort(F.concat(base, weak, find_spans(text, ENDPOINT, 4))), lambda p: F.struct(
        p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"),
        F.lit(False).alias("by_access"), F.lit(False).alias("by_secret")))
    # The second forward sweep sees secrets that only an identifier behind them has made strong.
    marked = _near(_near(_near(parts, False), True), False)
    whole = F.filter(marked, lambda p: ((p["kind"] == 3) & p["by_access"])
                     | ((p["kind"] == 4) & p["by_access"] & p["by_secret"]))
    spans = F.transform(whole, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"),
                                                  p["end"].alias("end")))
    has_access = F.exists(base, lambda b: b["kind"] == 1)
    return F.when(has_access, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def span_text(spans: Column, names: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, names))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
