"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns find the plain cases and always hold. They miss numbers that stand side by
side, as a pattern runs on from one into the next and the whole then fails its test. A
semi-Markov conditional random field finds those: it scores whole candidate spans (digit
count, check sum, grouping, surroundings) and picks the best set of spans, with their
kinds, for each run of numbers. Spans have at most ``MOST_GROUPS`` digit groups there, so
the work grows with the length of a text.

The model is trained on what the patterns find in a bounded sample, on pairs of such spans
written side by side, and on copies that were spoiled so that they are no longer valid.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 20_000  # texts whose number runs may be used for training, about
TRAINING_RUNS = 2_000  # number runs used for training at most
MOST_GROUPS = 8  # digit groups of one span that the model can find
MOST_SNIPPET = 200  # characters of a run of numbers used for training
STEPS = 150  # of training
FIXED_SCORE = 1000.0  # above any score of the model

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"[+(]{0,2}[0-9](?:[ ().+-]{0,3}[0-9])*+")
_GROUP = re.compile(r"\+?\(?([0-9]+)")
_NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int, int]  # start, end (exclusive) and place of the kind in ``KINDS``


def passes_luhn(digits: str) -> bool:
    doubled = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, in order. Spans of different kinds may overlap."""
    found, free = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _NAME:
                start -= 1
            if start < m.start():
                found.append((start, m.end(), 0))
                free = m.end()
    found += [(*m.span(), 1) for m in _IP.finditer(text) if _is_ip(m.group())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


N_FEATURES = 13


def span_features(text: str, start: int, end: int) -> tuple[int, ...]:
    """What the model knows of a span of numbers: the positions of the features that hold."""
    span = text[start:end]
    groups = [g for g in _NOT_DIGITS.split(span) if g]
    digits = "".join(groups)
    n, plus = len(digits), span[0] == "+"
    card = 14 <= n <= 19 and passes_luhn(digits)
    around = text[start - 1:start] + text[end:end + 1]
    holds = (True, card, card and max(map(len, groups)) - min(map(len, groups[:-1] or groups)) <= 2, 14 <= n <= 19, plus,
             plus and 10 <= n <= 15, 10 <= n <= 15, "(" in span and ")" in span, _is_ip(span), "." in span,
             "+" in span[1:], any(c.isalnum() or c in "_=" for c in around), len(groups) == 1)
    return tuple(i for i, held in enumerate(holds) if held)


Candidate = tuple[int, int, int, int, tuple[int, ...]]  # first group, group after the last, start, end, features


def candidates(text: str, start: int, end: int) -> tuple[int, list[Candidate]]:
    """The number of digit groups in a run, and all spans of a few whole groups."""
    groups = [(m.start(), m.end(), m.end() - m.start(1)) for m in _GROUP.finditer(text, start, end)]
    found = []
    for i, (first, _, _) in enumerate(groups):
        n = 0
        for j in range(i, min(i + MOST_GROUPS, len(groups))):
            _, last, digits = groups[j]
            n += digits
            if n > 19:
                break
            if n >= 10 or j == i + 3 and "." in text[first:last]:
                begin = first + (text[first] == "(" and ")" not in text[first:last])
                found.append((i, j + 1, begin, last, span_features(text, begin, last)))
    return len(groups), found


class _Example:
    """A run of numbers with known spans, for training."""

    def __init__(self, text: str):
        spans = {(s, e): kind for s, e, kind in pattern_spans(text) if kind}
        run = max(_RUN.finditer(text), key=lambda m: m.end() - m.start())
        self.size, self.found = candidates(text, *run.span())
        self.known = [spans.get((c[2], c[3])) for c in self.found]


def _gradient(example: _Example, scores: np.ndarray, touching: float) -> tuple[np.ndarray, float]:
    """Known minus expected use of each candidate and kind, and of touching spans.

    ``apart[k]`` and ``after[k]`` sum over all ways to read the first ``k`` groups that end with a
    plain group or with a span; ``rest`` does so for what follows a span.
    """
    n, weight = example.size, np.exp(np.clip(scores, -30, 30))
    total, joint = weight.sum(1), math.exp(touching)
    apart, after = [1.0] + [0.0] * n, [0.0] * (n + 1)
    by_end = sorted(range(len(example.found)), key=lambda c: example.found[c][1])
    at = 0
    for k in range(1, n + 1):
        apart[k] = apart[k - 1] + after[k - 1]
        while at < len(by_end) and example.found[by_end[at]][1] == k:
            i = example.found[by_end[at]][0]
            after[k] += (apart[i] + joint * after[i]) * total[by_end[at]]
            at += 1
    plain, rest = [0.0] * n + [1.0], [0.0] * n + [1.0]  # after a plain group, after a span
    for k in range(n - 1, -1, -1):
        spans = sum(total[c] * rest[f[1]] for c, f in enumerate(example.found) if f[0] == k)
        plain[k], rest[k] = plain[k + 1] + spans, plain[k + 1] + joint * spans
    whole = apart[n] + after[n]
    expected = np.array([(apart[f[0]] + joint * after[f[0]]) * rest[f[1]] for f in example.found])[:, None] * weight / whole
    both = sum(joint * after[f[0]] * total[c] * rest[f[1]] for c, f in enumerate(example.found)) / whole
    known = np.zeros_like(expected)
    for c, kind in enumerate(example.known):
        if kind:
            known[c, kind] = 1
    used = sorted((f[0], f[1]) for f, kind in zip(example.found, example.known) if kind)
    return known - expected, sum(a[1] == b[0] for a, b in pairwise(used)) - both


def train(runs: list[str]) -> tuple[np.ndarray, float]:
    """Weights per kind and feature, and the weight of two touching spans.

    ``runs`` are runs of numbers with the character before and after each.
    """
    examples: dict[tuple, list] = {}

    def add(example: _Example) -> None:
        key = (example.size, tuple(f[:2] + f[4:] for f in example.found), tuple(example.known))
        examples.setdefault(key, [example, 0])[1] += 1

    whole = []
    for text in runs:
        if sum(map(str.isdigit, text)) <= 19:  # a longer run may hold spans that the patterns miss
            add(_Example(text))
        spans = [s for s in pattern_spans(text) if s[2]]
        if len(spans) == 1 and spans[0][1] - spans[0][0] >= len(text) - 2:
            whole.append((text[spans[0][0]:spans[0][1]], spans[0][2]))
    for span, kind in whole:
        if kind == 2:  # another last digit breaks the check sum
            add(_Example(f" {span[:-1]}{(int(span[-1]) + 1) % 10} "))
        elif kind == 1:
            add(_Example(f" 400{span[span.index('.'):]} "))
    for (a, kind_a), (b, kind_b) in pairwise(whole):
        example = _Example(f" {a} {b} ")
        places = {(1, 1 + len(a)): kind_a, (2 + len(a), 2 + len(a) + len(b)): kind_b}
        example.known = [places.get((f[2], f[3])) for f in example.found]
        add(example)

    weights, touching = np.zeros((len(KINDS), N_FEATURES)), 0.0
    if not examples:
        return weights, touching
    masks = [np.array([[i in f[4] for i in range(N_FEATURES)] for f in e.found], float).reshape(-1, N_FEATURES)
             for e, _ in examples.values()]
    seen = sum(n for _, n in examples.values())
    size = np.full(weights.shape, 1e-3)
    for _ in range(STEPS):
        slope, pull = -1e-4 * weights, 0.0
        for (example, n), mask in zip(examples.values(), masks):
            if not example.found:
                continue
            change, join = _gradient(example, mask @ weights.T + np.array([-30, 0, 0, 0]), touching)
            slope += n / seen * change.T @ mask
            pull += n / seen * join
        size += slope ** 2
        weights += 0.5 * slope / np.sqrt(size)
        touching = float(np.clip(touching + pull, -3, 3))
    return weights, touching


class Finder:
    """Finds spans with trained weights, remembering the score of each set of features."""

    def __init__(self, model: tuple[np.ndarray, float]):
        weights, self.touching = model
        self.weights = weights.T.tolist()
        self.known: dict[tuple[int, ...], tuple[float, int]] = {}

    def score(self, features: tuple[int, ...]) -> tuple[float, int]:
        """Score and place of the best kind for a span of numbers."""
        if features not in self.known:
            self.known[features] = max((sum(self.weights[f][kind] for f in features), kind) for kind in (1, 2, 3))
        return self.known[features]

    def best_spans(self, text: str, start: int, end: int, fixed: list[Span]) -> list[Span]:
        """The best set of spans in a run of numbers. None cuts into ``fixed`` (sorted), which all stay."""
        size, found = candidates(text, start, end)
        held = {(s, e): kind for s, e, kind in fixed}
        starts, reach = [s for s, _, _ in fixed], [*accumulate((e for _, e, _ in fixed), max)]
        ending: dict[int, list] = {}
        for i, j, begin, stop, features in found:
            if (begin, stop) in held:
                ending.setdefault(j, []).append((i, FIXED_SCORE, (begin, stop, held[begin, stop])))
                continue
            before = bisect_left(starts, stop)
            if before == 0 or reach[before - 1] <= begin:
                score, kind = self.score(features)
                if score > 0:
                    ending.setdefault(j, []).append((i, score, (begin, stop, kind)))
        # Best score of the first k groups if they end with a plain group, or with a span.
        plain, spans = [(0.0, None)], [(-math.inf, None)]
        for k in range(1, size + 1):
            plain.append(max((plain[k - 1][0], (k - 1, False)), (spans[k - 1][0], (k - 1, True))))
            spans.append(max((((plain[i][0] + score, (i, False, span)), (spans[i][0] + self.touching + score, (i, True, span)))
                              [spans[i][0] + self.touching > plain[i][0]] for i, score, span in ending.get(k, ())),
                             default=(-math.inf, None)))
        k, in_span, chosen = size, spans[size][0] > plain[size][0], []
        while k > 0:
            if in_span:
                k, in_span, span = spans[k][1]
                chosen.append(span)
            else:
                k, in_span = plain[k][1]
        return chosen[::-1]

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """All spans by start, then kind, and whether the fixed patterns find each."""
        base = pattern_spans(text)
        found, near, at = [(*span, True) for span in base], [], 0
        for start, end in number_runs(text):
            while at < len(base) and base[at][0] < end:
                near.append(base[at])
                at += 1
            near = [span for span in near if span[1] > start]
            held = set(near)
            found += [(*span, False) for span in self.best_spans(text, start, end, near) if span not in held]
        return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def number_runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digit groups that are long enough for an address or a number."""
    for m in _RUN.finditer(text):
        if m.end() - m.start() >= 7:
            yield m.span()


def _snippets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"run": [f" {text} "[start:end + 2] for text in batch["text"] for start, end in number_runs(text)
                                    if end - start <= MOST_SNIPPET]}, dtype=object)


def train_model(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Train on at most ``TRAINING_RUNS`` runs of numbers from about ``TRAINING_TEXTS`` texts.

    Both are chosen by hash, so that repeated runs agree.
    """
    parts = 1 << 20
    share = min(1.0, TRAINING_TEXTS / max(docs.count(), 1))
    texts = docs.filter(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(parts)) < int(share * parts)))
    runs = texts.select("text").mapInPandas(_snippets, "run string")
    chosen = runs.orderBy(F.xxhash64("run"), "run").limit(TRAINING_RUNS).collect()
    return train([r["run"] for r in chosen])


FOUND = "array<struct<kind: string, start: int, end: int, plain: boolean>>"


def personal_spans(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start, end (exclusive, in code points)
    and whether the fixed patterns alone find it, ordered by start, then kind.

    Null texts are empty and have no spans. Repeated rows are kept.
    """
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(model)
        for batch in texts:
            yield pd.Series([[{"kind": KINDS[kind], "start": start, "end": end, "plain": plain}
                              for start, end, kind, plain in finder.spans(text or "")] for text in batch], dtype=object)

    return docs.select("doc_id", F.pandas_udf(find, FOUND)("text").alias("spans"))


def masked(text: str | None, spans: list) -> str | None:
    """``text`` with a label such as ``[CARD]`` in place of every span; overlapping ones get one label."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]]) if parts else text


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain cases, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = personal_spans(docs, train_model(docs))
    plain = F.filter("spans", lambda s: s.plain)
    of_kind = lambda kind: F.filter(plain, lambda s: s.kind == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
