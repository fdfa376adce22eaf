"""Token ids of whole texts, by a public tokenizer and a cache of words.

A text in Latin letters is cut into the tokenizer's pieces at once, and each
distinct piece is merged once by the tokenizer's model.  Other texts are cut at
blanks and line ends, and each distinct word is encoded once by the tokenizers
library.  Both equal encoding the text at once for tokenizers that drop white
space and never join words, as ``word_bpe_49k``.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ringtrial.llm.tables import slices

CACHED_WORDS = 50_000  # with the pieces about 50 MB in a Python worker; a full cache starts anew
CACHED_PIECES = 250_000
END_ID = 1

# How word_bpe_49k cuts a word into pieces before merging, and the texts for
# which lower-casing and this pattern do the same here as in its own library.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NOT_LATIN = re.compile(r"[^\n -~À-ÖØ-öø-ÿ]")
_LATIN_PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\n a-zß-öø-ÿ0-9]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds(dict):
    """Maps a piece of a word to its ids, merged by the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: as_bytes(chr(code))[0][0] for code in range(0xC0, 0x100)}

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.translate(self.letters)
        ids = self[piece] = pack_ids([t.id for t in self.merge(letters)])
        return ids


class WordEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces = PieceIds(self.tokenizer)
        self.by_piece = json.dumps(PIECE_PATTERN) in tokenizer_json

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return ids

    def encode(self, text: str) -> bytes:
        if self.by_piece and "<|" not in text and not _NOT_LATIN.search(text):
            if len(self.pieces) > CACHED_PIECES:
                self.pieces.clear()
            return b"".join(map(self.pieces.__getitem__, _LATIN_PIECE.findall(text.lower())))
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(tokenizer_json)


def text_encoder(tokenizer: str | None = None, end_id: int = END_ID) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of (key, text) to batches of (key, ids).

    The ids are those of the whole text, then ``end_id``, as little-endian
    uint32 bytes.  A NULL text counts as empty and yields the end id alone.
    The tokenizer file is read here and sent along, so executors need no copy.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in slices(batches):
            ids = [encoder.encode(t.as_py() or "") + end for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    return encode


def encode_texts(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of each row, as ``text_encoder`` makes them."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(text_encoder(tokenizer), f"key {kind}, ids binary").withColumnRenamed("key", key)
