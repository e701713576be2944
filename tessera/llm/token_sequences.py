"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in the order of their ids and laid end to end, each
closed by an end token.  A file holds that stream cut into sequences of one
length (``ids``: fixed-size lists of unsigned integers) with a ``mask`` of the
same shape that is false where the last sequence is filled up.  Files aren't
compressed, so any sequence of a memory-mapped file is read without copying.

A task writes a file of its own under a new name and reports it with the place
of each document.  Only files of tasks that succeeded are in that index; a
repeated task leaves a file that nobody reads.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import WordEncoder, portions, shared_encoder
from tessera.llm.tables import save

#: Tokens in a sequence, and sequences in a record batch.
SEQUENCE, BATCH = 2048, 128
INDEX = "doc_id {}, file string, part int, first long, n_tokens long"


class _Writer:
    """Cuts a stream of token ids into record batches."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        where, name = fs.FileSystem.from_uri(path)
        self.dtype, self.length, self.held, self.size = dtype, length, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = where.open_output_stream(name)
        self.file = ipc.new_file(self.out, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        if self.size >= self.length * BATCH:
            self._flush(self.size // (self.length * BATCH) * self.length * BATCH)

    def _flush(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.held), self.dtype)
        now, self.held, self.size = ids[:n], [ids[n:].tobytes()], len(ids) - min(n, len(ids))
        for at in range(0, len(now), self.length * BATCH):
            some = now[at:at + self.length * BATCH]
            mask = np.ones(-(-len(some) // self.length) * self.length, bool)
            mask[len(some):] = False
            full = np.concatenate([some, np.zeros(len(mask) - len(some), self.dtype)])
            self.file.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full, mask)], schema=self.schema))

    def close(self) -> None:
        self._flush(self.size)
        self.file.close()
        self.out.close()


class TokenFile:
    """Random access to the ids in one file."""

    def __init__(self, path: str):
        where, name = fs.FileSystem.from_uri(path)
        self.file = ipc.open_file(pa.memory_map(name) if isinstance(where, fs.LocalFileSystem) else where.open_input_file(name))
        self.length, self.at, self.ids = self.file.schema.field("ids").type.list_size, -1, None

    def read(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from place ``first`` on."""
        per_batch, found = self.length * BATCH, []
        while n > 0:
            at, start = divmod(first, per_batch)
            if at != self.at:
                self.at, self.ids = at, self.file.get_batch(at).column("ids").flatten().to_numpy()
            found.append(self.ids[start:start + n])
            first, n = first + len(found[-1]), n - len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate(found)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str, length: int = SEQUENCE) -> DataFrame:
    """Write the texts of ``docs`` (``doc_id, text``) as token files; returns their index.

    One row per document, repeated rows too: ``doc_id, file, part, first,
    n_tokens``, where ``first`` counts ids from the start of its file and
    ``part`` orders the files.  Null and empty texts have only the end token.
    ``tokenizer`` is the path of a definition, read here and sent to the tasks;
    its tokens must not hold white space.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    kind = docs.schema["doc_id"].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(WordEncoder, definition.value)
        end, part, place, out = np.array([end_id], encoder.dtype).tobytes(), TaskContext.get().partitionId(), 0, None
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            firsts, counts = [], []
            for texts in portions(batch.column("text")):
                out = out or _Writer(path, encoder.dtype, length)
                for ids in encoder.encode(texts):
                    out.add(ids + end)
                    firsts.append(place)
                    counts.append(len(ids) // encoder.dtype.itemsize + 1)
                    place += counts[-1]
            n = len(firsts)
            yield pa.record_batch([batch.column("doc_id"), pa.array([path] * n, pa.string()), pa.array([part] * n, pa.int32()), pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())], names=["doc_id", "file", "part", "first", "n_tokens"])
        if out:
            out.close()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return save(ordered.mapInArrow(write, INDEX.format(kind.simpleString())), "token-index")


def read_tokens(index: DataFrame) -> DataFrame:
    """Per document of an index: ``doc_id, start, n_tokens, ids_crc32``, read from the files.

    ``start`` counts the ids of all documents before it, over all files.  The
    checksum is of the ids as little-endian unsigned 32-bit integers.
    """
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row per file
    placed = index.join(files.select("file", before.alias("before")), "file")

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        source = TokenFile(rows["file"].iloc[0])
        rows = rows.sort_values("first")
        sums = [zlib.crc32(source.read(a, n).astype("<u4")) for a, n in zip(rows["first"], rows["n_tokens"], strict=True)]
        return pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["before"] + rows["first"], "n_tokens": rows["n_tokens"], "ids_crc32": sums})

    kind = index.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("file").applyInPandas(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
