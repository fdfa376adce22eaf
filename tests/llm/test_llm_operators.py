"""Training-data operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringtrial.llm import chat, decontamination, host_rules, line_dedup, ngram_join, packing, pii, preference, substring_dedup, token_files, tokens, wordhash
from ringtrial.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    passage, long_text = prose(rng, 60), prose(rng, 4000)
    base = [prose(rng, rng.randint(5, 150)) for _ in range(40)]
    near = [" ".join([*b.split()[:-1], "changed"]) for b in base[:12]]
    odd = [None, "", " \n\t", "one", "one", "a b c", "x " * 90, long_text, long_text + " end", "<|endoftext|> It's Ünïcode, 中文 1234!"]
    inserted = [f"{prose(rng, 20)}\n{passage}\n{prose(rng, 20)}" for _ in range(5)]
    rows = [*enumerate([*base, *near, *odd, *inserted, *base[:3]])]
    return [*rows, rows[0], (None, base[5])]  # a repeated row, and one without an id


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names the operators use themselves.
    rows = [(d, t, "score", 1) for d, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, leaks string, flagged int").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_ids_equal_encoding_at_once_and_survive_files(spark, docs, texts, nothing):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    want = Counter((d, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for d, t in texts)
    folder = run_folder(spark, "test")
    encode = tokens.word_encoder(tokenizer.to_str()).encode
    rng = random.Random(12)
    for _ in range(2000):
        text = "".join(rng.choices("abzAZ09 \n'stmdrevl.,!<>|#éÉßÀÖÿ中", weights=[9] * 31 + [1], k=rng.randint(0, 30)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    files = token_files.write_token_files(docs, folder)
    stored = token_files.read_token_files(files, folder).orderBy("part", "position").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in stored) == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in stored]
    assert ids == sorted(ids)
    assert [r.start for r in stored] == [0, *np.cumsum([r.n_tokens for r in stored])[:-1].tolist()]
    assert token_files.read_token_files(token_files.write_token_files(nothing, folder), folder).count() == 0


def test_a_damaged_frame_is_noticed():
    sink = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(sink)
    for i in range(3):
        writer.add(i, bytes([i]) * 400)
    writer.finish()
    data = bytearray(sink.getvalue().to_pybytes())
    assert token_files.TokenFileReader(pa.BufferReader(bytes(data))).ids(1) == b"\1" * 400
    reader = token_files.TokenFileReader(pa.BufferReader(bytes(data)))
    data[int(reader.offsets[1]) + 8] ^= 0xFF
    damaged = token_files.TokenFileReader(pa.BufferReader(bytes(data)))
    assert damaged.ids(0) == b"\0" * 400
    with pytest.raises(Exception):
        damaged.ids(1)


def test_packing_places_every_id_once_within_all_limits(spark, nothing):
    rng = np.random.default_rng(4)
    rows = []
    for i, n in enumerate([0, 1, 5000, *rng.integers(1, 300, 200).tolist()]):
        rows.append((i, np.arange(n, dtype="<u4").tobytes(), None if i % 3 == 0 else rng.integers(0, 2, n, np.uint8).tobytes()))
    limits = packing.Limits(tokens=256, segments=6, loss_tokens=150)
    examples = spark.createDataFrame(rows, "doc_id long, ids binary, loss binary").coalesce(1)
    pieces = packing.pack_examples(examples, limits).collect()
    joined, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        joined[p.doc_id] = joined.get(p.doc_id, b"") + bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.n_loss))
    assert joined == {i: ids for i, ids, _ in rows if ids}
    for placed in sequences.values():
        at = 0
        for offset, length, _ in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256 and len(placed) <= 6 and sum(n for *_, n in placed) <= 150
    assert packing.pack_documents(nothing).count() == 0


def test_document_measures_equal_a_plain_count(docs, texts, nothing):
    def count(text: str | None) -> tuple:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    named = lambda df: df.withColumn("source", F.col("leaks"))
    rows = host_rules.measure(named(docs)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == Counter(
        (d, *count(t)) for d, t in texts)
    assert host_rules.judge(named(nothing)).count() == 0


def test_a_host_of_failures_takes_its_good_documents_along(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 5 if i % 10 and i < 100 else 80), "bad" if i < 100 else None if i < 150 else "good") for i in range(300)]
    kept = {r.doc_id for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == set(range(100, 300))


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that quote control strings, escaped ones too.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> <\\|end|> [INST", "", None, "Ünï <|turn|><|text|>"]
    rows = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("position").collect()
    encoding = chat.chat_encoding(chat.read_ranks())
    at = 0
    for (_, _, role, text), row in zip(rows, turns, strict=True):
        got_role, got_text, learnt, _ = chat.parse_turn(encoding, bytes(row.ids), bytes(row.loss))
        assert (got_role, got_text, learnt) == (role or "", text or "", text or "" if role == "assistant" else "")
        assert row.start == at
        at += len(row.ids) // 4
    for text in filter(None, texts):
        assert chat.unescape(chat.escape(text)) == text and not any(c in chat.escape(text) for c in chat.CONTROL_STRINGS)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85), (1, 100)])
def test_similar_documents_equal_comparing_all_pairs(docs, texts, size, percent):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, group = [shingles(t) for _, t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {}
    for (d, _), g in zip(texts, group, strict=True):
        if d is not None:
            smallest[g] = min(d, smallest.get(g, d))
    want = Counter((d, len(s), smallest.get(g, d)) for (d, _), s, g in zip(texts, sets, group, strict=True))
    got = ngram_join.similar_documents(docs, size, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    rng = random.Random(31)
    words, other, new = (prose(rng, n).split() for n in (104, 40, 16))
    middle, left, right = " ".join(words), " ".join([*new[:8], *words[8:]]), " ".join([*words[:-8], *new[8:]])
    # Only the text without an id is similar to both others.
    rows = [(7, left), (None, middle), (8, right), (7, left), (7, right), *[(None, " ".join(other))] * 3, (9, "alone"), (None, ""), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    classes = ngram_join.similar_documents(table).where("n_shingles = 100").collect()
    assert [r.component_id for r in classes] == [7] * 5
    kept = Counter((r.doc_id, r.text) for r in ngram_join.one_per_class(table).collect())
    first = kept.keys() & {(7, left), (7, right)}
    assert len(first) == 1 and kept == Counter([*first, (None, " ".join(other)), (9, "alone"), (None, ""), (None, "")])


@pytest.mark.parametrize("length", [35, 90])
def test_repeated_sequences_equal_counting_all_windows(docs, texts, nothing, length):
    words = [WORD.findall(t or "") for _, t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    want = Counter()
    for (d, _), w in zip(texts, words, strict=True):
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(length)}
        want[d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs, length).collect())) == want
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_a_word_of_any_length_counts_as_one(spark):
    rng = random.Random(41)
    passage = prose(rng, 40)
    # A made-up word that looks like base64 data.
    rows = [(1, f"start {'QUJD' * 600_000} {passage}"), (2, f"{prose(rng, 9)} {passage}"), (3, "x" * wordhash.SLICE_BYTES)]
    for _, text in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        each = [wordhash.word_hashes(np.frombuffer(w.encode(), np.uint8)) for w in text.split()]
        assert wordhash.word_hashes(data).tolist() == np.concatenate(each).tolist() and len(wordhash.word_hashes(data)) == len(text.split())
    assert wordhash.word_hashes(np.frombuffer(f"a {rows[2][1]} b".encode(), np.uint8))[1] == wordhash.word_hashes(data)[0]
    got = {r.doc_id: r.text for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {d: t.removesuffix(f" {passage}") for d, t in rows}


def test_only_later_line_runs_go(spark):
    run, long_line = "a b\nc d\ne f", " ".join(f"w{i}" for i in range(25))
    rows = [(1, f"x\n{run}\ny"), (2, f"{run}\nz"), (3, "a b\nnew"), (4, long_line), (5, f"t\n{long_line}"), (5, f"t\n{long_line}"), (6, None), (None, "")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in out.collect()) == Counter(
        [(1, f"x\n{run}\ny"), (2, "z"), (3, "a b\nnew"), (4, long_line), (5, "t"), (5, "t"), (6, None), (None, "")])


def test_a_shared_footer_goes_from_all_but_the_first_document(spark):
    # Made-up pages.
    footer = "Visit our shop for more offers like this"
    rows = [(i, f"text {i}\nThank you\n{footer}") for i in range(4)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {0: rows[0][1], **{i: f"text {i}\nThank you" for i in range(1, 4)}}


def test_line_runs_are_found_alike_however_rows_are_spread(spark):
    rng = random.Random(21)
    pool = [prose(rng, rng.choice([2, 4, 5, 25])) for _ in range(12)]
    rows = [(rng.choice([None, *range(60)]), "\n".join(rng.choices([*pool, ""], k=rng.randint(0, 9)))) for _ in range(80)]
    rows = sorted({(d or -1, t): (d, t) for d, t in rows}.values(), key=lambda r: r[0] or -1)
    rows = [(i, t) for i, (_, t) in enumerate(rows)]

    seen, want = set(), Counter()
    for d, text in rows:
        lines = text.split("\n")
        filled = [i for i, x in enumerate(lines) if x]
        gone = set()
        for k in range(len(filled)):
            for size in (3, 1):
                run = tuple(lines[i] for i in filled[k : k + size])
                if len(run) == size and (size > 1 or len(run[0].split()) >= 5):
                    gone |= set(filled[k : k + size]) if run in seen else set()
                    seen.add(run)
        want[d, "\n".join(x for i, x in enumerate(lines) if i not in gone)] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        assert Counter((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(table.repartition(parts)).collect()) == want


def test_leaks_are_found_inside_long_documents_only_if_there(spark, docs, nothing):
    rng = random.Random(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([4, 12, 30, 200])]
    rows = [(i, f"{prose(rng, 900)} {t.replace("a", "A").replace("é", "É") if i == 2 else t}. {prose(rng, 900)}") for i, t in items] + [(9, None), (10, items[2][1][:60])]
    found = decontamination.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([*items, (7, None)], "item_id long, text string"), "found").collect()
    assert {r.doc_id: [x.item_id for x in r.found] for r in found} == {0: [], 1: [1], 2: [2], 3: [3], 9: [], 10: []}
    clean = decontamination.without_leaks(docs, nothing.select(F.col("doc_id").alias("item_id"), "text"))
    assert clean.columns == docs.columns and clean.count() == docs.count()


def test_leaks_equal_comparing_every_item_with_every_document(spark):
    rng = random.Random(17)
    pool = [prose(rng, 1) for _ in range(9)]
    text = lambda low, high: " ".join(rng.choices(pool, k=rng.randint(low, high)))
    items = [(i, text(0, 12)) for i in range(60)]
    rows = [(i, " ".join([text(0, 30), rng.choice(items)[1], text(0, 30)]) if i % 3 else text(0, 4)) for i in range(150)]
    rows += [(500, items[7][1].upper() + "!"), (501, None), (502, "")]

    def shingles(t):
        words = re.sub(f"[{re.escape(string.punctuation)}]", " ", (t or "").lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {(d, i) for d, t in rows for i, item in items if shingles(item) and 100 * len(shingles(item) & shingles(t)) >= 80 * len(shingles(item))}
    found = decontamination.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), "found")
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.found} == want
    short = {i for i, item in items if 0 < len(item.split()) < 5}
    assert any(i in short for _, i in want) and any(i not in short for _, i in want)


def test_preference_scores_tell_held_out_documents_apart(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) if i % 4 else " ".join(f"{w.upper()}!!" for w in prose(rng, 60).split()), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = preference.fit_preference(table, table.where("doc_id < 300").select("doc_id", "quality"))
    scored = table.where("doc_id >= 300").select("quality", preference.preference_score(model, F.col("text")).alias("s")).collect()
    assert all((r.s >= preference.PASS_SCORE) == (r.quality == 1) for r in scored)
    assert preference.fit(np.zeros((0, 1)), np.zeros(0, bool)).score(np.zeros((1, preference.features(np.empty(0, np.uint8)).size)))[0] > 0.3


def test_personal_data_in_usual_and_unusual_spellings():
    weights = pii.fit_weights()
    held_out = pii.examples(600, seed=77)
    right = sum(pii.best_spans(t, weights) == ([e] if e else []) for t, e in held_out)
    assert right >= 0.95 * len(held_out)
    # Made-up contact data.
    text = "mail a.b@c.example.org, call (555) 123-4567 or +1 555 123 4567, host 10.0.0.256 or 10.0.0.25, on 2024-11-12"
    found = [(s["kind"], text[s["start"] : s["end"]], s["pattern"]) for s in pii.personal_spans(text, weights)]
    assert ("email", "a.b@c.example.org", True) in found and ("ip", "10.0.0.25", True) in found
    assert ("phone", "+1 555 123 4567", True) in found and ("phone", "(555) 123-4567", False) in found
    assert not any("2024" in t or "256" in t for _, t, _ in found)
    assert pii.personal_spans("", weights) == []
    blocks = pii.BLOCK_ATOMS // 4 * "7 x " + "call (555) 123-4567 " + pii.BLOCK_ATOMS // 4 * "7 x "
    assert [blocks[a:b] for _, a, b in pii.best_spans(blocks, weights)] == ["(555) 123-4567"]
