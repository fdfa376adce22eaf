"""Lexical search, source mixtures and the divergence audit against plain computations, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ringtrial.llm import divergence, lexical_search, mixture
from ringtrial.llm.transducer import Transducer

LETTERS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
DIGITS_TOO = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def terms(text: str | None, others: str) -> list[str]:
    return re.findall(f"[^{others}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(17)
    vocabulary = ["".join(rng.choices("abcdEé中ß7", k=rng.randint(1, 6))) for _ in range(150)]
    text = lambda: " ".join(rng.choices(vocabulary, weights=range(1, 151), k=rng.choice([1, 5, 40, 90]))).replace(" a", ", A-")
    made = [(i, text(), rng.choice(["en", "de", None]), rng.choice(["a", "B", "é", "", None])) for i in range(150)]
    few = [(400 + i, "few words of a small language", "dk", "aB"[i % 2]) for i in range(4)]
    odd = [*few, (200, None, "en", "a"), (201, "", "fr", "only"), (202, " 12 - 7 ", None, None), (203, "x " * 3000, "en", "a"), (None, made[3][1], "en", "B")]
    return [*made, *odd, made[0], *[(300 + i, made[1][1], "en", "copies") for i in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, size int, term string").repartition(4).cache()


def test_a_transducer_gives_ordinals_and_shares_endings():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 9))).encode() for _ in range(500)})
    machine = Transducer(words)
    assert [machine.ordinal(w) for w in words] == list(range(len(words)))
    assert not any(machine.ordinal(w + b"x") is not None or machine.ordinal(b"x" + w) is not None for w in words)
    assert machine.ordinal(b"") is None and Transducer([]).ordinal(b"a") is None
    # Both words end alike: one state for the start, then one for each further letter.
    assert len(Transducer([b"abing", b"cbing"]).steps) == 6


def test_reading_lists_in_step_finds_the_highest_sums():
    rng = np.random.default_rng(3)
    for rows in (1, 30, 3000):
        lists = []
        for _ in range(7):
            owners = rng.permutation(rows)[: rng.integers(0, rows + 1)]
            lists.append((owners, np.sort(rng.integers(0, 50, len(owners)) ** 2)[::-1]))
        total = np.zeros(rows, np.int64)
        for owners, values in lists:
            total[owners] += values
        for least in (1, int(np.median(total))):
            found, sums = lexical_search.best_rows(lists, rows, 20, least)
            cut = max(least, np.sort(total)[::-1][:20][-1] if rows > 20 else 0)
            assert sorted(found.tolist()) == np.flatnonzero(total >= cut).tolist() and (total[found] == sums).all()


def test_search_equals_scoring_every_document(spark, docs, rows):
    items = [(1, rows[5][1]), (2, f"{rows[1][1]} {rows[1][1]} unseen"), (3, None), (4, "--"), (None, rows[9][1]), (1, rows[5][1])]
    counted = [(d, Counter(terms(t, DIGITS_TOO))) for d, t, *_ in rows]
    filled = sum(1 for _, c in counted if c)
    every = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    want = []
    for item_id, text in set(items):
        scores = []
        for d, c in counted:
            length = 75 + 25 * c.total() * filled // every
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                        for t in terms(text, DIGITS_TOO) if t in c)
            if score > 0:
                scores.append((-score, d is None, d))
        want += [(item_id, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:20])]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, lexical_search.search_documents(docs, table).collect())) == Counter(want)
    assert lexical_search.search_documents(docs.where("false"), table).count() == 0
    assert lexical_search.search_documents(docs, table.where("false")).count() == 0


def test_shards_and_blocks_of_few_documents_change_nothing(spark, docs, rows, monkeypatch):
    table = spark.createDataFrame([(1, rows[5][1]), (2, rows[6][1])], "item_id long, text string")
    want = Counter(map(tuple, lexical_search.search_documents(docs, table).collect()))
    monkeypatch.setattr("ringtrial.llm.decontamination.BLOCK_CHARS", 1)
    assert Counter(map(tuple, lexical_search.search_documents(docs, table).collect())) == want


def test_permutations_reach_every_number_once():
    for size in (1, 2, 3, 64, 1000, 4097):
        at, sizes = np.arange(size, dtype=np.uint64), np.full(size, size, np.uint64)
        orders = [mixture.permuted(at, sizes, np.full(size, seed, np.uint64)).tolist() for seed in (5, 6)]
        assert sorted(orders[0]) == sorted(orders[1]) == at.tolist()
        assert size < 64 or orders[0] != orders[1] != at.tolist()


def test_a_mixture_meets_its_targets_and_cuts_documents_into_whole_blocks(spark, docs, rows):
    weights = [("a", 5.0), ("B", 50.0), ("é", 1.0), ("", 2.0), (None, 1.0), ("only", 9.0)]  # none for "copies"
    table = spark.createDataFrame(weights, "source string, weight double")
    mixed = mixture.mix_sources(docs, table, block_words=16)
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len((text or "").split())
    sources = {r.source: r for r in mixed.sources.collect()}
    assert {s: r.source_size for s, r in sources.items()} == dict(size)
    level, weight, full = {s: r.target for s, r in sources.items()}, {**dict.fromkeys(size, 0.0), **dict(weights)}, set()
    while True:
        rest = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        if full == (full := full | {s for s in size if weight[s] * rest >= 3 * size[s]}):
            break
    assert "B" in full and "a" not in full
    assert level == pytest.approx({s: 3 * size[s] if s in full else weight[s] * rest for s in size})
    assert sum(level.values()) == pytest.approx(sum(size.values()))

    taken, blocks = Counter(), defaultdict(list)
    documents = {r.row: r for r in mixed.documents.collect()}
    by_number = {r.source_no: s for s, r in sources.items()}
    for s in mixed.spans.collect():
        assert 0 <= s.start < s.start + s.length <= documents[s.row].size
        taken[by_number[documents[s.row].source_no]] += s.length
        blocks[s.shard, s.place].append((s.offset, s.length))
    assert all(abs(taken[s] - t) <= 32 for s, t in level.items())
    for pieces in blocks.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 16
    assert len(documents) == len(rows)
    nothing = mixture.mix_sources(docs.where("false"), table)
    assert nothing.spans.count() == nothing.documents.count() == 0
    assert mixture.mix_sources(docs.where("text is null or text = ''"), table).spans.count() == 0


def test_a_mixture_does_not_depend_on_how_rows_are_spread(docs):
    draw = lambda df: Counter((r.doc_id, r.start, r.length, r.shard, r.place) for r in mixture.mix_sources(df, mixture.cycled_weights(df)).spans.collect())
    assert draw(docs.repartition(1)) == draw(docs.repartition(7))


def test_the_audit_equals_exact_arithmetic(spark, docs, rows):
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = terms(text, LETTERS)
        holding[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    want = Counter()
    difference = lambda p, q: (p - q) ** 2 // q
    for lang, held in holding.items():
        kept = [t for t, n in held.items() if n >= 3]
        sources = [s for name, s in counts if name == lang]
        together = sum((counts[lang, s] for s in sources), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        p, q = {s: share(counts[lang, s]) for s in sources}, share(together)
        for s in sources:
            pairs = sorted((-sum(difference(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            telling = sorted((-difference(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            for part, ranked in (("pair", pairs), ("term", telling[:20])):
                want.update((lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(ranked))
    assert Counter(map(tuple, divergence.audit_sources(docs, top_terms=20).collect())) == want
    assert divergence.audit_sources(docs.where("false")).count() == 0
    assert {r.value for r in divergence.audit_sources(docs.where("doc_id in (200, 201, 202) or source = 'copies' and text is null")).collect()} <= {0}


def test_frequencies_are_exact_beyond_the_range_of_products():
    counts, total = np.array([[0, 5, 10**15 - 1]]), np.array([[2 * 10**15]])
    assert divergence._frequencies(counts, total).tolist() == [[1 + 10**9 * (int(c) + 1) // (2 * 10**15) for c in counts[0]]]
