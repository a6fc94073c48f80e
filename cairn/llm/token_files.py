"""Token ids in files of fixed bit width.

A vocabulary of V ids needs w = bits(V - 1) bits an id. A file holds its documents' ids in blocks of BLOCK ids; 64 ids
fill exactly w 64-bit words, so numpy packs and unpacks whole blocks at once, and any id is found by its number alone.
After the blocks come block offsets, the documents' ids and token counts, and a footer:

    blocks | block offsets (u64) | doc_ids (i64) | token counts (i64) | width, ids, documents, blocks (4 x u64) | MAGIC
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cairn.llm.tokens import encode_batches

MAGIC = b"IDBITS01"
BLOCK = 1 << 16
FOOTER = 4 * 8 + len(MAGIC)
FILES = "shard int, path string, n_ids long, n_documents long"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """The ids, each in `width` bits, padded with zeros to a multiple of 64 ids."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), width), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """The first `count` ids (uint32) of what pack_bits made."""
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    lanes = np.empty((len(words), 64), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        lanes[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes.reshape(-1)[:count] & np.uint64((1 << width) - 1)).astype(np.uint32)


class TokenFileWriter:
    """Writes one file, block by block."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.waiting, self.n_waiting = [], 0
        self.offsets, self.doc_ids, self.counts = [], [], []
        self.n_ids = 0

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.counts.append(counts)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for at in range(0, whole, BLOCK):
                self._block(ids[at:at + BLOCK])
            self.waiting, self.n_waiting = [ids[whole:].copy()], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.stream.tell())
        self.stream.write(pack_bits(ids, self.width))

    def finish(self) -> tuple[int, int]:
        """Writes what is left, and the index; returns how many ids and documents the file holds."""
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        doc_ids, counts = np.concatenate(self.doc_ids), np.concatenate(self.counts)
        self.stream.write(np.array(self.offsets, "<u8").tobytes())
        self.stream.write(doc_ids.astype("<i8").tobytes() + counts.astype("<i8").tobytes())
        self.stream.write(np.array([self.width, self.n_ids, len(doc_ids), len(self.offsets)], "<u8").tobytes() + MAGIC)
        return self.n_ids, len(doc_ids)


class TokenFileReader:
    """Reads documents or any range of ids from one file."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        end = self._read(size - FOOTER, FOOTER)
        if end[-len(MAGIC):] != MAGIC:
            raise ValueError("not a token file")
        self.width, self.n_ids, documents, blocks = np.frombuffer(end[:32], "<u8").tolist()
        index = self._read(size - FOOTER - 8 * blocks - 16 * documents, 8 * blocks + 16 * documents)
        self.offsets = np.frombuffer(index, "<u8", blocks)
        self.doc_ids = np.frombuffer(index, "<i8", documents, 8 * blocks)
        self.counts = np.frombuffer(index, "<i8", documents, 8 * (blocks + documents))

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from number `start` up to `stop`, reading only the blocks that hold them."""
        parts = [np.empty(0, np.uint32)]
        for block in range(start // BLOCK, -(-stop // BLOCK)):
            count = min(BLOCK, self.n_ids - block * BLOCK)
            found = unpack_bits(self._read(int(self.offsets[block]), -(-count // 64) * self.width * 8), self.width, count)
            parts.append(found[max(0, start - block * BLOCK):stop - block * BLOCK])
        return np.concatenate(parts)

    def documents(self, ids_at_once: int = 16 * BLOCK):
        """(first document, ids, counts) of runs of documents, in order."""
        ends = np.cumsum(self.counts)
        first = start = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, start + ids_at_once, side="right")))
            stop = int(ends[last - 1])
            yield first, self.ids(start, stop), self.counts[first:last]
            first, start = last, stop


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, vocabulary: int, end_id: int) -> DataFrame:
    """Writes all documents' ids in ascending doc_id order, one file a task, and returns the list of files.

    The list (shard, path, n_ids, n_documents, first_id) is also written to `folder`/files. A file that a lost or
    repeated task left is in no list. Null texts are empty: the end id alone. `folder` must be new and shared by all
    executors.
    """
    width = max(1, (vocabulary - 1).bit_length())

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        writer = None
        for rows, ids, counts in encode_batches(batches, tokenizer, end_id):
            if writer is None:
                store.create_dir(root)
                stream = store.open_output_stream(store.normalize_path(root + path[len(folder):]))
                writer = TokenFileWriter(stream, width)
            writer.add(rows.column("doc_id").to_numpy(), counts, ids)
        if writer:
            n_ids, n_documents = writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "n_ids": n_ids, "n_documents": n_documents}],
                                             pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                                        ("n_ids", pa.int64()), ("n_documents", pa.int64())]))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    spark, first, files = documents.sparkSession, 0, []
    for row in sorted(ordered.mapInArrow(write, FILES).collect()):
        files.append((*row, first))
        first += row["n_ids"]
    listed = spark.createDataFrame(files, f"{FILES}, first_id long")
    listed.write.parquet(f"{folder}/files")
    return spark.read.schema(listed.schema).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files that `folder` lists: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32, the checksum of its ids as little-endian unsigned 32-bit integers."""
    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as stream:
                    reader = TokenFileReader(stream)
                    for first, ids, counts in reader.documents():
                        ends = np.cumsum(counts)
                        data = memoryview(ids.astype("<u4").tobytes())
                        checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(reader.doc_ids[first:first + len(counts)]), pa.array(base + ends - counts),
                             pa.array(counts), pa.array(checks, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        base += len(ids)

    files = spark.read.parquet(f"{folder}/files")
    return (files.repartition(max(1, files.count()), "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
