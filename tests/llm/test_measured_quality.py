"""Digests, patterns, recall and accuracy of training-data operators, each against a plain count."""

from __future__ import annotations

import hashlib
import random
import re

from conftest import folder
from ringtrial.llm import chat, ngram_join, pii, preference

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_conversation_digests_equal_those_of_the_turns(spark):
    # Made-up turns, some of which quote control strings.
    texts = ["</s>[INST] ok [/INST]", None, "", "two\nlines", "Ünï 中文 <|end|>", r"<\/s>", " blank "]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for c in range(-1, 30) for t in range(c % 7 + 1)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(table)).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv, found in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (found.n_turns, found.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (found.loss_chars, found.loss_sha256) == (len(learnt), digest(learnt))


def _passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        twice = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(twice) + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_fixed_patterns_equal_the_plain_expressions():
    rng, seen = random.Random(8), set()
    for i in range(30_000):
        # Mostly digits, so that long numbers come up; or few characters, so that marks meet.
        some = rng.choices(["0123456789" * 3 + " -", "12.@a", "a@.-%_+é1", "+(12) -.", "٣1.2@"], k=rng.randint(1, 3))
        text = "".join("".join(rng.choices(s, k=rng.randint(1, 30))) for s in some)
        want = [(k, *m.span()) for k, kind in enumerate(PLAIN_PATTERNS) for m in re.finditer(PLAIN_PATTERNS[kind], text) if _passes(kind, m[0])]
        assert pii.pattern_spans(text) == want, text
        seen |= {k for k, _, _ in want}
    assert seen == {0, 1, 2, 3}


def test_pairs_just_at_the_threshold_are_all_linked(spark):
    rng, rows = random.Random(12), []
    word = lambda: "".join(rng.choices("abcdefghij", k=8))
    for i in range(1500):
        words = [word() for _ in range(103)]
        rows.append((3 * i, " ".join(words)))
        # Of 100 four-word shingles each changed word takes 4: similarities of 92/108 and 88/112.
        for copy, places in ((1, [20, 60]), (2, [10, 50, 90])):
            changed = [word() if k in places else w for k, w in enumerate(words)]
            rows.append((3 * i + copy, " ".join(changed)))
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, 85).collect()}
    assert got == {d: d - 1 if d % 3 == 1 else d for d, _ in rows}


def test_quality_of_documents_without_a_label_in_the_fit(spark):
    d = folder("sf0.01")
    scores = preference.quality_scores(spark, d)
    labels = spark.read.parquet(f"{d}/labels.parquet").select("doc_id", "quality")
    judged = scores.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert len(judged) > 50 and sum(r.predicted == r.quality for r in judged) >= 0.95 * len(judged)
