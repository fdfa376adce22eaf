"""Token-id files in the seekable zstandard format.

Each document is a run of independent zstandard frames, so a reader
decompresses only the documents it wants.  The last data frame lists the
documents (id, whether the id is present, number of ids).  A skippable frame at
the end holds the seek table: per frame its compressed size, content size and
the low 32 bits of the content's XXH64, then the number of frames, a flag byte
and a magic number.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtrial.llm.tables import read_table, slices, stage
from ringtrial.llm.tokens import encode_texts
from ringtrial.session import run_folder

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FRAME_BYTES = 1 << 26  # longer documents take several frames
INDEX_ROW = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("n_tokens", "<i8")])


def open_folder(location: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a shared folder, given as a URI or an absolute path."""
    return pafs.FileSystem.from_uri(location if ":" in location else f"file://{location}")


class TokenFileWriter:
    """Appends documents to an open binary stream."""

    def __init__(self, stream):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.frames: list[bytes] = []
        self.documents: list[tuple[int, int, int]] = []

    def _frame(self, content: bytes) -> None:
        data = self.compressor.compress(content)
        self.stream.write(data)
        self.frames.append(struct.pack("<III", len(data), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        for at in range(0, max(len(ids), 1), FRAME_BYTES):
            self._frame(ids[at : at + FRAME_BYTES])
        self.documents.append((doc_id or 0, doc_id is not None, len(ids) // 4))

    def finish(self) -> None:
        self._frame(np.array(self.documents, INDEX_ROW).tobytes())
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads single documents of a file by position; a damaged frame raises ``ValueError``."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC or not flags & CHECKSUM_FLAG:
            raise ValueError("not a seekable token file with checksums")
        self.frames = np.frombuffer(self._at(size - 9 - 12 * count, 12 * count), "<u4").reshape(count, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        self.documents = np.frombuffer(self._content(count - 1), INDEX_ROW)
        per_document = np.maximum(1, -(-self.documents["n_tokens"] * 4 // FRAME_BYTES))
        self.first_frame = np.concatenate([[0], np.cumsum(per_document)])

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def _content(self, frame: int) -> bytes:
        compressed, size, checksum = map(int, self.frames[frame])
        content = zstandard.ZstdDecompressor().decompress(self._at(int(self.offsets[frame]), compressed), max_output_size=size)
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return content

    def ids(self, position: int) -> bytes:
        """The ids of the document at ``position`` in the file."""
        return b"".join(map(self._content, range(self.first_frame[position], self.first_frame[position + 1])))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents below ``folder`` in ascending ``doc_id`` order; return the list of files.

    The list holds ``part`` (the files' order), ``path``, ``n_docs``,
    ``n_tokens`` and ``start``, the number of ids in the files before.  Each attempt of a task writes a file of its own and only
    finished attempts reach the list, so a repeated task does no harm.  NULL
    ids come first; rows with the same id lie side by side.  An empty table
    gives an empty list.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    encoded = encode_texts(ordered.sortWithinPartitions("doc_id", F.xxhash64("text")), tokenizer)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, stream = TaskContext.get().partitionId(), None, None
        fs, root = open_folder(folder)
        path = f"{root}/{part:08d}-{uuid.uuid4().hex}.ids.zst"
        for batch in slices(batches):
            if batch.num_rows and writer is None:
                fs.create_dir(root, recursive=True)
                stream = fs.open_output_stream(path, compression=None)
                writer = TokenFileWriter(stream)
            for doc_id, ids in zip(*batch.columns, strict=True):
                writer.add(doc_id.as_py(), ids.as_py())
        if writer is not None:
            writer.finish()
            stream.close()
            tokens = sum(n for *_, n in writer.documents)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "path": [path.removeprefix(root + "/")],
                                              "n_docs": pa.array([len(writer.documents)], pa.int64()), "n_tokens": pa.array([tokens], pa.int64())})

    files = stage(encoded.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token-file-list")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files, each file read by one task.

    Returns ``part, position, doc_id, start, n_tokens, ids``; ``start`` is the
    number of ids in all documents before it.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in slices(batches):
            for part, path, start in zip(*batch.columns, strict=True):
                with fs.open_input_file(f"{root}/{path}") as source:
                    reader = TokenFileReader(source)
                    sizes = reader.documents["n_tokens"]
                    starts = start.as_py() + np.cumsum(sizes) - sizes
                    for at in range(0, len(reader.documents), 512):
                        some = reader.documents[at : at + 512]
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array(np.full(len(some), part.as_py())),
                            "position": pa.array(np.arange(at, at + len(some))),
                            "doc_id": pa.array(some["doc_id"].astype("i8"), mask=some["known"] == 0),
                            "start": pa.array(starts[at : at + 512]),
                            "n_tokens": pa.array(some["n_tokens"].astype("i8")),
                            "ids": pa.array([reader.ids(i) for i in range(at, at + len(some))], pa.binary()),
                        })

    one_each = files.select("part", "path", "start").repartition(max(1, files.count()))
    return one_each.mapInArrow(read, "part long, position long, doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of ``documents`` as files, read them back, and give each document's place in the whole corpus."""
    folder = run_folder(spark, "token-files")
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
