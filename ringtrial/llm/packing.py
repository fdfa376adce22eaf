"""Packing examples into training sequences under several limits at once.

A sequence holds a limited number of tokens, of segments and of loss-bearing
tokens.  Each open sequence takes, from a pool of waiting pieces, the piece
whose demand has the largest dot product with the capacity still free, so that
pieces heavy in one dimension go where that dimension is free.  When nothing
fits whole, a piece is cut to fill the gap.  Each partition packs its own rows
in one streaming pass: no shuffle, and at most one underfilled sequence at its
end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrial.llm.tables import read_table, slices
from ringtrial.llm.tokens import text_encoder

POOL_PIECES = 512
ROWS_OUT = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Example:
    """An example's ids and the running count of its loss-bearing tokens (None: all bear loss)."""

    key: object
    ids: np.ndarray
    loss_before: np.ndarray | None

    def loss(self, start: int, end: int) -> int:
        return end - start if self.loss_before is None else int(self.loss_before[end] - self.loss_before[start])

    def cut(self, start: int, tokens: int, loss_tokens: int) -> int:
        """The furthest end such that [start, end) holds at most so many tokens and loss-bearing tokens."""
        end = min(start + tokens, len(self.ids))
        if self.loss_before is None:
            return min(end, start + loss_tokens)
        most = self.loss_before[start] + loss_tokens
        return min(end, int(np.searchsorted(self.loss_before, most, side="right")) - 1)


class Packer:
    """Fills sequences from a bounded pool of pieces; ``placed`` collects (example, start, end, sequence, offset)."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.sequence = first_sequence
        self.pool: list[tuple[Example, int, int]] = []
        self.demand = np.zeros((POOL_PIECES, 3), np.int64)
        self.placed: list[tuple[Example, int, int, int, int]] = []

    def add(self, example: Example) -> None:
        start, size = 0, len(example.ids)
        while size - start >= self.limits[0] or example.loss(start, size) > self.limits[2]:
            end = example.cut(start, self.limits[0], self.limits[2])
            if end - start == self.limits[0]:
                self.placed.append((example, start, end, self.sequence, 0))
                self.sequence += 1
            else:
                self._wait(example, start, end)
            start = end
        if start < size:
            self._wait(example, start, size)

    def _wait(self, example: Example, start: int, end: int) -> None:
        self.demand[len(self.pool)] = end - start, 1, example.loss(start, end)
        self.pool.append((example, start, end))
        if len(self.pool) == POOL_PIECES:
            while len(self.pool) > POOL_PIECES // 2:
                self.fill_one()

    def fill_one(self) -> None:
        """Close one sequence from the pool."""
        free, offset = self.limits.copy(), 0
        while self.pool and free.min() > 0:
            demand = self.demand[: len(self.pool)]
            score = (demand / self.limits) @ (free / self.limits)
            fits = (demand <= free).all(axis=1)
            whole = bool(fits.any())
            i = int(np.argmax(np.where(fits, score, -1.0) if whole else score))
            example, start, end = self.pool[i]
            if not whole:
                end = example.cut(start, int(free[0]), int(free[2]))
                if end == start:
                    break
            self.placed.append((example, start, end, self.sequence, offset))
            free -= (end - start, 1, example.loss(start, end))
            offset += end - start
            self._shrink(i, end)
        self.sequence += 1

    def _shrink(self, i: int, start: int) -> None:
        """Keep what is left of piece ``i`` from ``start`` on, or drop it."""
        example, _, end = self.pool[i]
        if start < end:
            self.pool[i] = example, start, end
            self.demand[i] = end - start, 1, example.loss(start, end)
            return
        last = self.pool.pop()
        if i < len(self.pool):
            self.pool[i] = last
            self.demand[i] = self.demand[len(self.pool)]


PIECE_COLUMNS = {"start": "long", "length": "long", "n_loss": "long", "ids": "binary", "doc_tokens": "long",
                 "sequence_id": "long", "offset": "long"}


def _piece_rows(placed: list, key_type: pa.DataType) -> pa.RecordBatch:
    whole = lambda values: pa.array(values, pa.int64())
    return pa.RecordBatch.from_arrays([
        pa.array([e.key for e, *_ in placed], key_type),
        whole([start for _, start, *_ in placed]),
        whole([end - start for _, start, end, *_ in placed]),
        whole([e.loss(start, end) for e, start, end, *_ in placed]),
        pa.array([e.ids[start:end].tobytes() for e, start, end, *_ in placed], pa.binary()),
        whole([len(e.ids) for e, *_ in placed]),
        whole([sequence for *_, sequence, _ in placed]),
        whole([offset for *_, offset in placed]),
    ], ["key", *PIECE_COLUMNS])


def pack_batches(batches: Iterable[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Pack one partition's batches of (key, ids) or (key, ids, loss)."""
    packer, key_type = Packer(limits, TaskContext.get().partitionId() << 40), None
    for batch in slices(batches):
        key_type = batch.column(0).type
        masks = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
        for key, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), masks, strict=True):
            before = None if mask is None else np.concatenate([[0], np.cumsum(np.frombuffer(mask, np.uint8), dtype=np.int64)])
            packer.add(Example(key, np.frombuffer(ids or b"", "<u4"), before))
            if len(packer.placed) >= ROWS_OUT:
                yield _piece_rows(packer.placed, key_type)
                packer.placed.clear()
    while packer.pool:
        packer.fill_one()
    if packer.placed:
        yield _piece_rows(packer.placed, key_type)


def _piece_schema(rows: DataFrame, key: str) -> str:
    return ", ".join([f"key {rows.schema[key].dataType.simpleString()}", *(f"{c} {t}" for c, t in PIECE_COLUMNS.items())])


def pack_examples(examples: DataFrame, limits: Limits = Limits(), key: str = "doc_id") -> DataFrame:
    """Pieces of the examples with their place: one row per piece.

    ``examples`` holds ``key``, ``ids`` (little-endian uint32 bytes) and may
    hold ``loss`` (one byte per id, 0 or 1; NULL or absent: every id bears
    loss).  Returns ``key, start, length, n_loss, ids, doc_tokens, sequence_id,
    offset``; the pieces of a sequence lie gapless from offset 0.  An example
    without ids yields no row; repeated rows are packed each on its own, and a
    NULL key is carried along.
    """
    columns = [key, "ids", *(["loss"] if "loss" in examples.columns else [])]
    packed = examples.select(*columns).mapInArrow(lambda batches: pack_batches(batches, limits), _piece_schema(examples, key))
    return packed.withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Whole documents as token ids, packed into sequences; rows as from ``pack_examples``."""
    encode = text_encoder(tokenizer)
    packed = docs.select("doc_id", "text").mapInArrow(lambda batches: pack_batches(encode(batches), limits), _piece_schema(docs, "doc_id"))
    return packed.withColumnRenamed("key", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of ``documents`` with its place and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "n_loss")
