"""Finding personal data: fixed patterns, and a semi-Markov model for spellings they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms.  A semi-Markov conditional random field then
reads every stretch of text with a digit or an at sign: it scores whole
candidate spans by features of the entire span, and dynamic programming over
spans of bounded length picks boundaries and kinds together.  Its spans are
added where no pattern matched.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
MAX_ATOMS = 20  # of a span; an atom is a run of digits or of letters, or one other character
BLOCK_ATOMS = 2000

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_CLUE = re.compile(r"[0-9@]+")


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(number: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(c)] if i % 2 else c) for i, c in enumerate(reversed(number))) % 10 == 0


def octets(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if octets(m[0].split("."))]
    found += [(2, m.start(), m.end()) for m in _CARD.finditer(text)
              if 16 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return found


def zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches worth reading closely: up to 40 characters around each digit or at sign, joined if they meet."""
    start = end = None
    for m in _CLUE.finditer(text):
        if end is not None and m.start() - 8 <= end:
            end = m.end()
            continue
        if end is not None:
            yield _grown(text, start, end)
        start, end = m.start(), m.end()
    if end is not None:
        yield _grown(text, start, end)


def _grown(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch with the rest of its first and last word, and an opening sign before it."""
    low, high = max(0, start - 40), min(len(text), end + 40)
    while start > low and not text[start - 1].isspace():
        start -= 1
    while end < high and not text[end].isspace():
        end += 1
    return start, end


def span_features(span: str, before: str, after: str) -> np.ndarray:
    """Features of a whole candidate span and the characters before and after it."""
    number = digits(span)
    n, groups = len(number), re.split(r"[^0-9]+", span)
    letters = any(c.isalpha() for c in span)
    name, at, domain = span.partition("@")
    labels = domain.split(".")
    return np.array([
        1, n < 7, 7 <= n <= 9, 10 <= n <= 11, 12 <= n <= 15, 16 <= n <= 19, n > 19,
        16 <= n <= 19 and not letters and luhn(number),
        letters, bool(re.search(r"[^0-9A-Za-z ().+-]", span)),
        bool(at and name and len(labels) > 1 and all(labels) and "@" not in domain and " " not in span),
        len(groups) == 4 and "." in span and not re.search(r"[^0-9.]", span) and all(groups) and octets(groups),
        span[0] == "+", span[0] == "(" and ")" in span, span.count("(") != span.count(")"),
        len(groups) == 1, len(groups) >= 3 and len(groups[-1]) == 4 and not letters, len(groups[-1]) <= 2,
        len(groups) >= 3 and max(map(len, groups)) <= 4 and min(len(g) for g in groups[-2:]) >= 3,
        before.isalnum() or before in ("+", "(", "@", "."), after[:1].isalnum() or after[:1] == "@",
        len(after) == 2 and after[0] in ".-_" and after[1].isalnum(),
        before in ("-", "/", ":"), after[:1] in ("-", "/", ":"), "  " in span,
    ], float)


N_FEATURES = len(span_features("0", "", ""))


@dataclass(frozen=True)
class Lattice:
    """All candidate spans of a text: atoms' borders, and per span its first and last border and features."""

    borders: list[int]
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


def atom_borders(text: str) -> list[int]:
    return [m.start() for m in _ATOM.finditer(text)] + [len(text)]


def lattice(text: str, borders: list[int], begin: int = 0, end: int | None = None) -> Lattice:
    """Candidate spans that start at the atoms from ``begin`` to before ``end``."""
    first, last, features = [], [], []
    for i, a in enumerate(borders[:-1][begin:end], begin):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i + 1, min(i + MAX_ATOMS, len(borders) - 1) + 1):
            b = borders[j]
            if text[b - 1].isalnum() and (b - a >= 7):
                first.append(i)
                last.append(j)
                features.append(span_features(text[a:b], text[a - 1 : a], text[b : b + 2]))
    return Lattice(borders, np.array(first, int), np.array(last, int), np.array(features).reshape(-1, N_FEATURES))


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best segmentation's spans, as (kind, start, end); atoms outside spans score 0.

    Features are held for BLOCK_ATOMS starts at a time, so a text that is all
    digits needs little memory.
    """
    borders = atom_borders(text)
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for begin in range(0, len(borders) - 1, BLOCK_ATOMS):
        cells = lattice(text, borders, begin, begin + BLOCK_ATOMS)
        scores = cells.features @ weights
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        for k in np.flatnonzero(tops > 0):
            ending.setdefault(int(cells.last[k]), []).append((int(cells.first[k]), float(tops[k]), int(kinds[k])))
    if not ending:
        return []
    best, choice = [0.0], [None]
    for j in range(1, len(borders)):
        top, how = best[j - 1], None
        for i, gain, kind in ending.get(j, ()):
            if best[i] + gain > top:
                top, how = best[i] + gain, (i, kind)
        best.append(top)
        choice.append(how)
    out, j = [], len(borders) - 1
    while j > 0:
        if choice[j] is None:
            j -= 1
        else:
            i, kind = choice[j]
            out.append((kind, borders[i], borders[j]))
            j = i
    return out[::-1]


def examples(count: int, seed: int = 5) -> list[tuple[str, tuple[int, int, int] | None]]:
    """Training texts made up from common spellings, each with at most one entity, and numbers that are none."""
    rng = random.Random(seed)
    digit = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8)))

    def card() -> str:
        body = digit(15)
        number = next(body + c for c in "0123456789" if luhn(body + c))
        return rng.choice(["", " ", "-", "."]).join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, a, b = digit(3), digit(3), digit(4)
        return rng.choice([f"+{digit(1)} ({area}) {a}-{b}", f"({area}) {a}-{b}", f"({area}) {a} {b}", f"{area}-{a}-{b}",
                           f"+{digit(2)} {area} {a} {b}", f"{area}.{a}.{b}", f"+{digit(11)}"])

    entity = [
        lambda: f"{word()}{rng.choice(['.', '_', '', '+'])}{rng.choice([word(), digit(2)])}@{word()}{rng.choice(['', digit(1)])}.{word()}{rng.choice(['', '.com', '.org'])}",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        card, phone,
    ]
    other = [
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"{digit(2)}/{digit(2)}/{digit(4)}",
        lambda: f"{digit(2)}:{digit(2)}:{digit(2)}", lambda: digit(rng.randint(1, 24)), lambda: f"{digit(4)}-{digit(4)}",
        lambda: f"{digit(3)},{digit(3)}.{digit(2)}", lambda: ".".join(digit(rng.randint(1, 4)) for _ in range(rng.choice([2, 3, 5]))),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))), lambda: f"{digit(4)} {digit(4)} {digit(2)} {digit(3)}",
        lambda: " ".join(digit(rng.randint(1, 3)) for _ in range(5)), lambda: f"@{word()}{digit(2)}", lambda: f"{digit(3)}-{digit(1)}-{digit(2)}-{digit(6)}-{digit(1)}",
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(1900, 2030)}", lambda: f"{rng.randint(256, 999)}.{digit(3)}.{digit(3)}.{digit(3)}",
    ]
    out = []
    for i in range(count):
        left, right = rng.choice(["", f"{word()} ", f"{word()}: "]), rng.choice(["", f" {word()}", ".", ", "])
        if i % 2:
            out.append((left + rng.choice(other)() + right, None))
        else:
            kind = i // 2 % 4
            text = entity[kind]()
            out.append((left + text + right, (kind, len(left), len(left) + len(text))))
    return out


@lru_cache(maxsize=1)
def fit_weights(count: int = 600, steps: int = 60) -> np.ndarray:
    """Weights (features x kinds) that maximise the likelihood of the examples' segmentations.

    The likelihood sums over all segmentations by forward and backward passes.
    """
    data = []
    for text, entity in examples(count):
        cells = lattice(text, atom_borders(text))
        gold = np.zeros((len(cells.first), len(KINDS)))
        if entity:
            starts, ends = np.array(cells.borders)[cells.first], np.array(cells.borders)[cells.last]
            gold[(starts == entity[1]) & (ends == entity[2]), entity[0]] = 1
        if len(cells.first):
            data.append((cells, gold))
    weights, squares = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-3)
    weights[0] = -2
    for _ in range(steps):
        gradient = -0.002 * len(data) * weights
        for cells, gold in data:
            gradient += cells.features.T @ (gold - _marginals(cells, cells.features @ weights))
        squares += gradient**2
        weights += gradient / np.sqrt(squares)
    return weights


def _marginals(cells: Lattice, scores: np.ndarray) -> np.ndarray:
    """The probability of every candidate span and kind."""
    size = len(cells.borders)
    total = np.logaddexp.reduce(scores, axis=1).tolist()
    first, last = cells.first.tolist(), cells.last.tolist()
    forward, backward = [0.0] * size, [0.0] * size
    by_last, by_first = [[] for _ in range(size)], [[] for _ in range(size)]
    for k, (i, j) in enumerate(zip(first, last, strict=True)):
        by_last[j].append(k)
        by_first[i].append(k)
    add = lambda terms: (top := max(terms)) + float(np.log(sum(np.exp(t - top) for t in terms))) if len(terms) > 1 else terms[0]
    for j in range(1, size):
        forward[j] = add([forward[j - 1], *(forward[first[k]] + total[k] for k in by_last[j])])
    for i in range(size - 2, -1, -1):
        backward[i] = add([backward[i + 1], *(backward[last[k]] + total[k] for k in by_first[i])])
    return np.exp(np.array(forward)[cells.first, None] + scores + np.array(backward)[cells.last, None] - forward[-1])


def personal_spans(text: str, weights: np.ndarray) -> list[dict]:
    """All spans by kind and start; ``pattern`` tells those of the fixed patterns from the model's."""
    base = pattern_spans(text)
    found = [(*s, True) for s in base]
    for a, b in zones(text):
        for kind, start, end in best_spans(text[a:b], weights):
            if all(a + end <= s or e <= a + start for _, s, e in base):
                found.append((kind, a + start, a + end, False))
    return [{"kind": KINDS[k], "start": s, "end": e, "pattern": p} for k, s, e, p in sorted(found)]


def find_personal_data(text: Column) -> Column:
    """The spans in a text as an array of ``kind, start, end, pattern``, in code points; none for a NULL text."""
    weights = fit_weights()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, pattern: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([personal_spans(t.as_py() or "", weights) for t in texts], kind)

    return find(text)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every text of ``documents``: pattern matches counted and digested, and all spans."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
