"""Token files for random access: Arrow IPC files of equal-length sequences.

A collection becomes a folder of files, in id order.  Each record of a file is one sequence:

* ``ids``: fixed-size list of ``length`` token ids, 16 bits wide where the vocabulary allows;
* ``mask``: fixed-size list of booleans, false where the last sequence of a file is padded;
* ``doc_ids``, ``doc_starts``: the documents that start in this sequence, and where.

Lists of fixed size lie one after another without offsets, so a memory-mapped file gives any
sequence, or a whole batch as a matrix, without copying.  A document never continues in
the next file.  Files are written under a name of their own attempt and then renamed, so
a repeated task replaces its file.

Each document ends with the id ``end``; a null text counts as empty.  Rows that repeat an id
lie side by side; rows without an id come first.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skywave.llm.common import id_and_text, read_corpus, stage
from skywave.llm.tokens import tokenizer_path, word_encoder
from skywave.session import fresh_subdir, shared_dir

LENGTH = 2048
BATCH = 256  # sequences in a record batch


def sequence_schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32()))])


class SequenceWriter:
    """Writes a run of documents to one file, a batch of sequences at a time."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.dtype, self.length = dtype, length
        self.schema = sequence_schema(dtype, length)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.size, self.total = [], 0, 0
        self.starts: list[tuple[int, int | None]] = []  # of documents in the waiting ids

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.starts.append((self.size, doc_id))
        self.waiting.append(ids)
        count = len(ids) // self.dtype.itemsize
        self.size += count
        self.total += count
        if self.size >= BATCH * self.length:
            self.flush(self.size // self.length)

    def flush(self, rows: int) -> None:
        """Write ``rows`` sequences, the last one padded if too few ids wait."""
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        end = rows * self.length
        whole = np.zeros(end, self.dtype)
        whole[:len(ids)] = ids[:end]
        starts = [(at, doc) for at, doc in self.starts if at < end]
        bounds = np.searchsorted([at for at, _ in starts], np.arange(rows + 1) * self.length).astype(np.int32)
        doc_ids = pa.array([doc for _, doc in starts], pa.int64())
        places = pa.array([at % self.length for at, _ in starts], pa.int32())
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(whole), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(end) < len(ids)), self.length),
            pa.ListArray.from_arrays(bounds, doc_ids), pa.ListArray.from_arrays(bounds, places)], schema=self.schema))
        self.waiting, self.size = [ids[end:].tobytes()], max(self.size - end, 0)
        self.starts = [(at - end, doc) for at, doc in self.starts if at >= end]

    def close(self) -> None:
        if self.size:
            self.flush(-(-self.size // self.length))
        self.file.close()


def write_files(docs: DataFrame, folder: str, tokenizer: str, end: int, length: int = LENGTH) -> DataFrame:
    """Write ``docs`` under ``folder``; return (part, file, n_tokens), one row for each
    file, in the order of ids."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, writer = TaskContext.get().partitionId(), word_encoder(tokenizer), None
        store, root = fs.FileSystem.from_uri(folder)
        name, draft = f"part-{part:06d}.arrow", f"{root}/_{uuid.uuid4().hex}"
        tail = np.array([end], encoder.dtype).tobytes()
        for batch in batches:
            if writer is None and batch.num_rows:
                store.create_dir(root)
                sink = store.open_output_stream(draft)
                writer = SequenceWriter(sink, encoder.dtype, length)
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                for doc_id, ids in zip(few["doc_id"].to_pylist(), encoder.encode(few["text"].to_pylist())):
                    writer.add(doc_id, ids + tail)
        if writer:
            writer.close()
            sink.close()
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name],
                                              "n_tokens": pa.array([writer.total], pa.int64())})

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(write, "part int, file string, n_tokens long"), "token-files")


def documents_in(reader: pa.RecordBatchFileReader) -> Iterator[tuple[int | None, int, int, int]]:
    """(doc_id, start in the file, n_tokens, crc32 of the ids as 32-bit integers) of each
    document of a file, read one batch at a time."""
    def more(doc: tuple[int | None, int, int, int], ids: np.ndarray) -> tuple[int | None, int, int, int]:
        return doc[0], doc[1], doc[2] + len(ids), zlib.crc32(ids.astype("<u4").tobytes(), doc[3])

    doc, read = None, 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        length = batch.schema.field("ids").type.list_size
        ids = batch["ids"].flatten().to_numpy()
        ids = ids[:np.count_nonzero(batch["mask"].flatten().to_numpy(zero_copy_only=False))]
        row = np.repeat(np.arange(batch.num_rows), np.diff(batch["doc_starts"].offsets.to_numpy()))
        edges = [*(batch["doc_starts"].flatten().to_numpy() + row * length).tolist(), len(ids)]
        if doc:
            doc = more(doc, ids[:edges[0]])
        for doc_id, begin, end in zip(batch["doc_ids"].flatten().to_pylist(), edges, edges[1:]):
            if doc:
                yield doc
            doc = more((doc_id, read + begin, 0, 0), ids[begin:end])
        read += len(ids)
    if doc:
        yield doc


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the ``files`` that
    ``write_files`` returned; start counts the ids of all documents before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                with store.open_input_file(f"{root}/{name}") as source:
                    found = list(documents_in(pa.ipc.open_file(source)))
                ids, starts, sizes, sums = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), "start": pa.array(np.array(starts) + before),
                    "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # One task for each file: small rows would otherwise be merged into one task.
    return placed.repartitionByRange(max(files.count(), 1), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenise_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection as token files in the shared folder and read them back."""
    target = fresh_subdir(shared_dir(spark), "token-sequences")
    files = write_files(read_corpus(spark, folder, "documents"), target, tokenizer_path("byte_bpe_50k.json"), end=2)
    return read_documents(files, target)
