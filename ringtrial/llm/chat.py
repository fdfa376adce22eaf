"""Chat formatting on token level.

A turn becomes reserved ids around separately encoded segments:
``<|turn|> role <|text|> content <|end|>``.  Control strings occurring inside a
role or content get a backslash after their first character, and one more if
backslashes stand there already, which undoes exactly.  The loss mask covers
assistants' contents and comes from prefix sums of the segments' lengths.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtrial.llm.tables import slices

# How a byte-level vocabulary cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that this template or common serving stacks read as control tokens.
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
_PLAIN = re.compile(rf"([<\[])(\\*(?:{_RESTS}))")
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_RESTS}))")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def chat_encoding(ranks_text: str) -> tiktoken.Encoding:
    """The vocabulary with the template's marks on the first free ids."""
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks_text.splitlines() if line)}
    free = max(ranks.values()) + 1
    marks = {mark: free + i for i, mark in enumerate((TURN, TEXT, END))}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marks)


def read_ranks(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def assemble(encoding: tiktoken.Encoding, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and loss mask of all turns one after the other, and where each turn ends."""
    turn, text, end = (encoding.encode_single_token(m) for m in (TURN, TEXT, END))
    segments: list[list[int]] = []
    for role, content in zip(roles, texts, strict=True):
        segments += [[turn], encoding.encode_ordinary(escape(role)), [text], encoding.encode_ordinary(escape(content)), [end]]
    ends = np.cumsum([len(s) for s in segments])
    ids = np.fromiter((i for s in segments for i in s), "<u4", int(ends[-1]) if segments else 0)
    steps = np.zeros(len(ids) + 1, np.int8)
    for k, role in enumerate(roles):
        if role == "assistant" and ends[5 * k + 3] > ends[5 * k + 2]:
            steps[ends[5 * k + 2]] += 1
            steps[ends[5 * k + 3]] -= 1
    return ids, np.cumsum(steps[:-1], dtype=np.uint8), ends[4::5]


def format_turns(conversations: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """One row per turn: ``conv_id, turn, position, start, ids, loss``.

    ``ids`` (little-endian uint32) of a conversation's rows joined in order of
    ``position`` are the formatted conversation; ``start`` is the number of ids
    before the turn, ``loss`` one byte per id.  A conversation is never held in
    one piece, so its length does not matter.  NULL roles and texts count as
    empty.  Turns with equal numbers are ordered by role, then length, a NULL turn
    comes first, and repeated rows stay.
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chat_encoding(ranks)
        for batch in slices(batches):
            roles, texts = ([x or "" for x in batch.column(i).to_pylist()] for i in (2, 3))
            ids, loss, ends = assemble(encoding, roles, texts)
            starts = np.concatenate([[0], ends[:-1]]).astype(int) if len(ends) else ends
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(roles, pa.string()), pa.array([len(x) for x in texts], pa.int64()),
                pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary()),
                pa.array([loss[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary()),
            ], ["conv_id", "turn", "role", "chars", "ids", "loss"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        encode, "conv_id long, turn long, role string, chars long, ids binary, loss binary")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "chars", F.xxhash64("ids"))
    before = F.sum(F.octet_length("ids") / 4).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select("conv_id", "turn", (F.row_number().over(in_order) - 1).alias("position"),
                       F.coalesce(before, F.lit(0)).cast("long").alias("start"), "ids", "loss")


def parse_turn(encoding: tiktoken.Encoding, ids: bytes, loss: bytes) -> tuple[str, str, str, int]:
    """A formatted turn's role, text, text under the mask, and length in characters."""
    all_ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(loss, np.uint8).astype(bool)
    marks = [encoding.encode_single_token(m) for m in (TURN, TEXT, END)]
    at = [int(np.flatnonzero(all_ids == m)[0]) for m in marks]
    decode = lambda x: encoding.decode_bytes(x.tolist()).decode()
    return (unescape(decode(all_ids[at[0] + 1 : at[1]])), unescape(decode(all_ids[at[1] + 1 : at[2]])),
            unescape(decode(all_ids[mask])), len(decode(all_ids)))


def conversation_digests(formatted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per conversation, read back from its ids: number of turns and digests of all text and of the text under the mask.

    ``turns_sha256`` is over role, line end, text, line end of each turn;
    ``loss_sha256`` over the unescaped text under the mask.  Turns stream
    through in order, so a conversation of any length needs little memory.
    """
    import hashlib

    ranks = read_ranks(ranks_path)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current, done = chat_encoding(ranks), None, []

        def flush() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*done, strict=True)] or [[] for _ in range(6)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        def close() -> None:
            conv_id, turns, every, chars, under, length = current
            done.append((conv_id, turns, every.hexdigest(), chars, under.hexdigest(), length))

        for batch in slices(batches):
            for conv_id, ids, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, length = parse_turn(encoding, ids, loss)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += length
            yield flush()
        if current is not None:
            close()
            yield flush()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "ids", "loss").mapInArrow(digest, schema)
