"""Token ids in files of independent compressed frames with a seek table at the end.

Each document is one zstandard frame of little-endian unsigned 32-bit ids. A
skippable frame with the document ids, and a byte for each that marks missing ones,
follows, then the seek table of the public
zstandard seekable format: compressed size, decompressed size and checksum of
every frame. A reader fetches the table and then decompresses only the frames of
the documents it wants. Any zstandard tool can decompress a whole file.

Files appear under names of their own and count only once the manifest, written
through Spark's commit, lists them, so repeated tasks leave no double documents.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traction.llm.pretokens import slices, token_ids

SEEK_TABLE_FRAME, SEEK_TABLE_END, DOC_IDS_FRAME = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
MANIFEST = "part int, path string, n_docs long, n_ids long"
BATCH_BYTES = 4 << 20


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(out, docs: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write one file of ``(doc_id, ids)``; its numbers of documents and ids."""
    compressor = zstandard.ZstdCompressor(level=1)
    table, doc_ids, total = [], [], 0
    for doc_id, ids in docs:
        frame = compressor.compress(ids)
        out.write(frame)
        table.append((len(frame), len(ids), checksum(ids)))
        doc_ids.append(doc_id)
        total += len(ids) // 4
    names = np.array([i or 0 for i in doc_ids], "<i8").tobytes() + bytes(i is None for i in doc_ids)
    out.write(struct.pack("<II", DOC_IDS_FRAME, len(names)) + names)
    table.append((len(names) + 8, 0, checksum(b"")))
    entries = np.array(table, ENTRY).tobytes()
    out.write(struct.pack("<II", SEEK_TABLE_FRAME, len(entries) + 9) + entries)
    out.write(struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEK_TABLE_END))
    return len(doc_ids), total


def read_frames(file, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, ids before it in the file, ids)``, decompressing only the ``wanted`` documents."""
    size = file.seek(0, io.SEEK_END)
    file.seek(size - 9)
    frames, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_TABLE_END or flags != HAS_CHECKSUMS:
        raise ValueError("no seek table at the end of the file")
    file.seek(size - 9 - frames * ENTRY.itemsize)
    table = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
    ends = np.cumsum(table["packed"], dtype=np.int64)
    starts = ends - table["packed"]
    file.seek(int(starts[-1]) + 8)
    doc_ids = np.frombuffer(file.read(8 * (frames - 1)), "<i8").tolist()
    doc_ids = [None if missing else i for i, missing in zip(doc_ids, file.read(frames - 1), strict=True)]
    before = np.cumsum(table["plain"], dtype=np.int64) - table["plain"]
    decompressor = zstandard.ZstdDecompressor()
    for k, doc_id in enumerate(doc_ids):
        if wanted is not None and doc_id not in wanted:
            continue
        file.seek(int(starts[k]))
        ids = decompressor.decompress(file.read(int(table["packed"][k])), max_output_size=int(table["plain"][k]))
        if len(ids) != table["plain"][k] or checksum(ids) != table["checksum"][k]:
            raise ValueError(f"frame {k} of document {doc_id} is damaged")
        yield doc_id, int(before[k]) // 4, ids


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text, append ``end_id`` and write files in ascending ``doc_id`` order.

    Returns the manifest, one row per file, which is also stored in the folder.
    Null texts are empty. Rows that share an id follow each other, ordered by
    text; rows without an id come after all others, by a hash of their text. Other columns
    are ignored. ``folder`` must be reachable from every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def written(batches):
        table = token_ids(shared.value)
        docs_of = (
            (doc_id, table.encode(text) + end)
            for batch in slices(batches)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
        )
        first = next(docs_of, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as out:
            n_docs, n_ids = write_frames(out, _chained(first, docs_of))
        row = {"part": TaskContext.get().partitionId(), "path": name, "n_docs": n_docs, "n_ids": n_ids}
        yield pa.RecordBatch.from_pylist([row], MANIFEST_ARROW)

    # However many rows have no id, the hash deals them over files.
    order = [F.col("doc_id").asc_nulls_last(), F.when(F.col("doc_id").isNull(), F.xxhash64("text")).asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    ordered.mapInArrow(written, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


MANIFEST_ARROW = pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])


def _chained(first, rest):
    yield first
    yield from rest


def read_token_files(manifest: DataFrame, folder: str, wanted: set[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of all or the ``wanted`` documents.

    ``wanted`` is a small set of ids that travels with each task.
    """

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['path']}") as file:
                    found, size = [], 0
                    for doc_id, before, ids in read_frames(io.BufferedReader(file, 1 << 20), wanted):
                        found.append((doc_id, row["start"] + before, ids))
                        size += len(ids)
                        if size >= BATCH_BYTES:
                            yield _batch(found)
                            found, size = [], 0
                    if found:
                        yield _batch(found)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    # One row per file: deal the files out, as each stands for much reading.
    files = files.repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
    )
