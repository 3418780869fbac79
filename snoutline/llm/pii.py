"""Find personal data in texts: fixed rules first, then a semi-Markov conditional random field.

The rules find well-formed addresses and numbers. People also write them in other ways: a
phone number without its country code, or an address with [at] for @. Around digits and such marks, the model
scores whole candidate spans, by the number of digits, their grouping, the marks between
them and the word before, and dynamic programming over spans of bounded length picks the best
boundaries and kinds together. It learns from spans that the rules find in the corpus, as
they are and rewritten in those other ways. Spans of the rules always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import read
from snoutline.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Most texts with a rule's span that the model is fitted on.
TRAIN_TEXTS = 400
#: Longest span of the model, in tokens.
LONGEST = 24

_DIGITS = re.compile(r"[0-9]+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
_AT = re.compile(r"[\[(]at[\])]")
_CUES = frozenset("call card cell contact email fax ip mail mobile phone tel telephone visa write".split())

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def rule_spans(text: str) -> list[Span]:
    """Well-formed personal data. Matches of one kind do not overlap; every text is read once, however long."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_END.match(text, start - 1):
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    ends = {"ip": 0, "card": 0}
    for run in _DIGITS.finditer(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD)):
            match = pattern.match(text, run.start()) if run.start() >= ends[kind] else None
            if match:
                ends[kind] = match.end()
                digits = _digits(match[0])
                if kind == "ip" and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in match[0].split(".")):
                    found.append(("ip", *match.span()))
                elif kind == "card" and 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _tokens(text: str, start: int, end: int) -> list[tuple[int, int]]:
    return [m.span() for m in _TOKEN.finditer(text, start, end)]


def _possible(part: str) -> list[str]:
    """Kinds that a span may have at all: where it starts and ends, and how many digits and marks it has."""
    if not (part[0].isalnum() or part[0] in "(+") or not part[-1].isalnum() or "\n" in part:
        return []
    if "@" in part or _AT.search(part):
        return ["email"] if part[0].isalnum() else []
    if re.search(r"[^\W\d_]", part):
        return []
    n = len(_digits(part))
    return [k for k, ok in (("ip", part.count(".") == 3 and n <= 12), ("card", 13 <= n <= 19), ("phone", 7 <= n <= 15)) if ok]


def _features(text: str, start: int, end: int, kind: str) -> list[str]:
    """Features of a whole span of a kind."""
    part = text[start:end]
    groups = [len(g) for g in _DIGITS.findall(part)]
    before = re.search(r"([^\W\d_]+)\W*$", text[max(0, start - 16) : start])
    next_to_word = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    marks = "".join(sorted(set(re.sub(r"[^\W_]", "", part))))[:8]
    names = ["any", f"marks={marks}", f"cut={next_to_word}"]
    if kind == "email":
        name, host = re.split(r"\s*(?:@|[\[(]at[\])])\s*", part, maxsplit=1)
        names += [f"words={len(name.split())}", f"dot={bool(re.search(r'[\[(]dot[\])]|[.]', host))}"]
    else:
        names += [f"digits={min(20, sum(groups))}", f"groups={'-'.join(map(str, groups[:6]))}", f"cue={bool(before) and before[1].lower() in _CUES}"]
    if kind == "card":
        names.append(f"check={luhn(_digits(part))}")
    return [f"{kind}:{n}" for n in names]


def _segments(text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, str]]:
    """All spans of tokens [i, j) with a kind that they may have."""
    for i, (start, _) in enumerate(tokens):
        if text[start].isalnum() or text[start] in "(+":
            for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
                for kind in _possible(text[start : tokens[j - 1][1]]):
                    yield i, j, kind


def decode(text: str, start: int, end: int, weights: dict[str, float]) -> list[Span]:
    """The best-scoring set of spans between two places that do not overlap; a token outside all spans scores 0."""
    tokens = _tokens(text, start, end)
    ending: dict[int, list[tuple[int, str]]] = {}
    for i, j, kind in _segments(text, tokens):
        ending.setdefault(j, []).append((i, kind))
    if not ending:
        return []
    best, via = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
    for j in range(1, len(tokens) + 1):
        best[j] = best[j - 1]
        for i, kind in ending.get(j, ()):
            score = best[i] + sum(weights.get(f, -0.5) for f in _features(text, tokens[i][0], tokens[j - 1][1], kind))
            if score > best[j]:
                best[j], via[j] = score, (i, kind)
    found, j = [], len(tokens)
    while j > 0:
        if via[j]:
            i, kind = via[j]
            found.append((kind, tokens[i][0], tokens[j - 1][1]))
            j = i
        else:
            j -= 1
    return found[::-1]


def _fit(examples: list[tuple[str, list[Span]]], steps: int = 60, rate: float = 0.5, decay: float = 0.002) -> dict[str, float]:
    """Weights that make the right spans of the examples likely, by gradient steps on their conditional log-likelihood."""
    names: dict[str, int] = {}
    cases = []
    for text, spans in examples:
        tokens = _tokens(text, 0, len(text))
        rows = [(i, j, np.array([names.setdefault(f, len(names)) for f in _features(text, tokens[i][0], tokens[j - 1][1], k)]), (k, tokens[i][0], tokens[j - 1][1]) in spans) for i, j, k in _segments(text, tokens)]
        if rows:
            cases.append((len(tokens), rows))
    weight, squares = np.zeros(len(names)), np.full(len(names), 1e-6)
    for _ in range(steps):
        slope = -decay * len(cases) * weight
        for n, rows in cases:
            scores = [weight[f].sum() for _, _, f, _ in rows]
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            order = sorted(range(len(rows)), key=lambda r: rows[r][1])
            at = 0
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                while at < len(order) and rows[order[at]][1] == j:
                    ahead[j] = np.logaddexp(ahead[j], ahead[rows[order[at]][0]] + scores[order[at]])
                    at += 1
            order.sort(key=lambda r: -rows[r][0])
            at = 0
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1]
                while at < len(order) and rows[order[at]][0] == i:
                    behind[i] = np.logaddexp(behind[i], behind[rows[order[at]][1]] + scores[order[at]])
                    at += 1
            for (i, j, f, right), score in zip(rows, scores, strict=True):
                slope[f] += right - np.exp(ahead[i] + score + behind[j] - ahead[n])
        squares += slope**2
        weight += rate * slope / np.sqrt(squares)
    return {f: float(weight[k]) for f, k in names.items()}


def _rewrite(kind: str, value: str) -> list[str]:
    """Other ways in which people write a value that the rules find."""
    if kind == "email":
        name, host = value.split("@", 1)
        return [f"{name}{a}{host.replace('.', d)}" for a, d in ((" [at] ", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "))]
    if kind == "phone":
        local = re.sub(r"^\+[0-9]+[ .-]*", "", value)
        digits = _digits(local)[-10:]
        return [local, f"{digits[:3]}-{digits[3:6]}-{digits[6:]}", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", "00" + value[1:]]
    return []


def _harmless(n: int) -> list[str]:
    """Numbers that are no personal data: dates, times, amounts, versions, ranges and identifiers."""
    k = 7919 * (n + 3)
    return [
        f"{1950 + n % 80}-{1 + n % 12:02}-{1 + n % 28:02}", f"{n % 24:02}:{k % 60:02}:{n % 60:02}", f"{k % 999},{n % 900 + 100:03},{k % 900 + 100}.{n % 100:02}",
        f"{n % 9}.{k % 30}.{n % 12}", f"{1900 + n % 99}-{1901 + n % 99} {k % 900}", f"{k * 1_000_003 % 10**11}", f"{k * 1_000_003 % 10**8}", f"{300 + n}.{k % 999}.{300 + k % 600}.{n}",
        f"{k % 100} {n % 1000} {k % 1000} {n % 1000}",
        # Long numbers whose check digit is wrong.
        *(x for x in map(str, range(k * 10**11 + 10**15, k * 10**11 + 10**15 + 2)) if not luhn(x)),
        f"3.{k * 10**8 + 3}",
    ]


def fit(docs: DataFrame, train_texts: int = TRAIN_TEXTS) -> dict[str, float]:
    """Weights learnt from at most ``train_texts`` texts of ``docs`` in which the rules find something."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, context: string, value: string>>")
    def known(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("context", pa.string()), ("value", pa.string())]))
        return pa.array([[{"kind": k, "context": t[max(0, a - 12) : a], "value": t[a:b]} for k, a, b in rule_spans(t)[:20]] for t in texts.to_pylist()], kind)

    likely = docs.where(F.col("text").rlike("[0-9@]"))
    share = F.pmod(F.xxhash64("text"), F.lit(max(1, likely.count() // (20 * train_texts))))
    found = likely.where(share == 0).select(F.explode(known("text")).alias("s")).select("s.*").distinct()
    values = found.orderBy(F.xxhash64("value"), "context").limit(train_texts).collect()
    examples = []
    for n, row in enumerate(values):
        for value in (row.value, *_rewrite(row.kind, row.value)):
            lead = row.context.rpartition("\n")[2] if n % 2 else "as "
            lead = re.sub(r"[0-9@+(]", "", lead)
            examples.append((f"{lead}{value} so", [(row.kind, len(lead), len(lead) + len(value))]))
        examples += [(f"in {x} of", []) for x in _harmless(n)]
    return _fit(examples)


def _stretches(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Places around digits and at-marks that no span of the rules covers yet."""
    marks = [m.span() for m in _DIGITS.finditer(text)]
    marks += [(i, i + 1) for i, c in enumerate(text) if c == "@"] if "@" in text else []
    marks += [m.span() for m in _AT.finditer(text)] if "at]" in text or "at)" in text else []
    covered = sorted((a, b) for _, a, b in taken)
    free, k = [], 0
    for a, b in sorted(marks):
        while k < len(covered) and covered[k][1] <= a:
            k += 1
        if k == len(covered) or covered[k][0] >= b:
            free.append((a, b, covered[k - 1][1] if k else 0, covered[k][0] if k < len(covered) else len(text)))
    at = 0
    while at < len(free):
        start, end, low, high = free[at]
        at += 1
        while at < len(free) and free[at][0] - end <= 6 and free[at][3] == high:
            end = free[at][1]
            at += 1
        digits = end - start >= 7
        if digits or not text[start].isdigit():
            reach = 0 if text[start].isdigit() and "@" not in text[start:end] and "at" not in text[start:end] else 40
            yield max(low, start - max(2, reach)), min(high, end + reach)


def find_spans(text: str | None, weights: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """Spans of the rules, and all spans."""
    base = rule_spans(text or "")
    more = [s for a, b in _stretches(text or "", base) for s in decode(text, a, b, weights)]
    return base, in_order(base + more)


def _digest(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: ``kind:start:end``, comma-joined, in characters; null texts have none."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("struct<base: string, spans: string>")
    def find(texts: pa.Array) -> pa.Array:
        found = [tuple(map(_digest, find_spans(t.as_py(), shared.value))) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["base", "spans"])

    out = docs.withColumn("_found", find("text"))
    return out.withColumns({"base_spans": F.col("_found.base"), "spans": F.col("_found.spans")}).drop("_found")


def find_personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the rules' spans, a digest of them, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
