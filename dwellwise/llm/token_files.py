"""Token files: all ids of a corpus on end, in document order, with Elias-Fano coded boundaries.

A corpus is a folder of files, each one range of ascending document ids:

    ids of all its documents | boundaries | document ids | footer

Ids take two bytes where the vocabulary has at most 65,536 entries, else four. Boundaries (the
first id of each document, and the end) and document ids are Elias-Fano coded, so a reader finds
document i without a table of 64-bit offsets. Files are written by one task each under a name of
the attempt and renamed when complete, so a repeated task replaces its file by an equal one.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.encode import piece_encoder
from dwellwise.llm.elias_fano import EliasFano
from dwellwise.llm.words import slices

_FOOTER = "<8sQQQB"  # magic, bytes of ids, bytes of both lists, documents without an id, bytes an id
_MAGIC = b"TOKFILE1"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1)) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, folder: str, name: str):
        store, path = _open(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        magic, self.size, lists, self.nulls, width = struct.unpack(_FOOTER, self.file.read_at(struct.calcsize(_FOOTER), self.file.size() - struct.calcsize(_FOOTER)))
        if magic != _MAGIC:
            raise ValueError(f"{name} is no token file")
        self.dtype = np.dtype(f"<u{width}")
        raw = self.file.read_at(lists, self.size)
        self.bounds, used = EliasFano.from_bytes(raw)
        self.keys, _ = EliasFano.from_bytes(raw[used:])

    def __len__(self) -> int:
        return self.bounds.n - 1

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nulls else self.keys.select(i - self.nulls)

    def ids(self, i: int, j: int | None = None) -> np.ndarray:
        """Ids of document ``i``, or of documents ``i`` to ``j - 1`` on end."""
        a, b = self.bounds.select(i), self.bounds.select(i + 1 if j is None else j)
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((b - a) * width, a * width), self.dtype)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, drops_space: bool, files: int | None = None) -> DataFrame:
    """Encode ``text`` and write it in ascending ``doc_id`` order (null ids first, null texts as empty).

    ``vocabulary`` names a file that every worker can open. Returns one row for each file: part
    (files in order), name, docs, ids and start, the ids in all files before it. Rows that repeat
    an id are separate documents next to each other, ordered by their text.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = piece_encoder(vocabulary, drops_space), TaskContext.get()
        store, path = _open(folder)
        name, keys, sizes = f"part-{task.partitionId():05d}.ids", [], [0]
        draft = f"{path}/_{name}-{task.taskAttemptId()}"
        store.create_dir(path)
        with store.open_output_stream(draft) as out:
            for batch in slices(batches):
                coded = encoder.encode(batch.column("text").to_pylist(), end_id)
                out.write(b"".join(coded))
                keys += batch.column("doc_id").to_pylist()
                sizes += [len(c) // encoder.dtype.itemsize for c in coded]
            bounds, nulls = np.cumsum(sizes), keys.count(None)
            lists = EliasFano.encode(bounds).to_bytes() + EliasFano.encode(np.array(keys[nulls:], np.int64)).to_bytes()
            out.write(lists + struct.pack(_FOOTER, _MAGIC, int(bounds[-1]) * encoder.dtype.itemsize, len(lists), nulls, encoder.dtype.itemsize))
        store.move(draft, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "docs": len(keys), "ids": int(bounds[-1])}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    written = sorted(ordered.mapInArrow(write, "part long, name string, docs long, ids long").collect())
    starts = np.cumsum([0, *(r.ids for r in written)]).tolist()
    rows = [(*r, start) for r, start in zip(written, starts, strict=False)]
    return spark.createDataFrame(rows, "part long, name string, docs long, ids long, start long")


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """One row for each document in the files of ``manifest``: where its ids lie, how many, and their checksum.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(folder, row["name"])
            bounds = file.bounds.decode()
            keys = np.concatenate([np.zeros(file.nulls, np.int64), file.keys.decode()])
            for i in range(0, len(file), 2000):
                j = min(i + 2000, len(file))
                ids = file.ids(i, j).astype("<u4")
                at = bounds[i : j + 1] - bounds[i]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:j], mask=np.arange(i, j) < file.nulls), pa.array(row["start"] + bounds[i:j]), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    parts = max(1, manifest.count())
    return manifest.repartitionById(parts, F.col("part").cast("int")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
