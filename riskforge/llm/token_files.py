"""A corpus as flat files of token ids that a trainer can memory-map.

Each partition of the documents, taken in ascending key order, writes three flat files: the ids of all its
documents as unsigned integers, the 64-bit position at which each document ends, and each document's 64-bit key.
A manifest table names the files that count, with the number of ids before each of them. A task that is run again
writes new files under new names, so the manifest never points at a half-written one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.staging import staged
from riskforge.llm.tokens import encoder
from riskforge.sources.workspace import new_output_dir

MANIFEST_FIELDS = "file string, first_key bigint, documents bigint, tokens bigint, id_bytes int"
READ_BYTES = 8_000_000


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if ":" in folder else (pafs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Writes the ids of all whole texts in ascending ``key`` order and returns the manifest.

    Every document ends with ``end_id``; a null or empty text is that id alone. Ids take 16 bits where the
    vocabulary fits, else 32. A null key comes first and is stored as the smallest 64-bit integer; rows that share
    a key are ordered by text. An empty table gives an empty manifest.
    """
    target = folder or new_output_dir(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = encoder(tokenizer), 2 if encoder(tokenizer).size <= 2**16 and end_id < 2**16 else 4
        store, path = _store(target)
        store.create_dir(path, recursive=True)
        name, ends, keys, total = f"{uuid.uuid4().hex}", [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as ids_file:
            for batch in batches:
                for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode.encode((body.as_py() or "").encode()) + end_id.to_bytes(4, "little"), "<u4")
                    ids_file.write(ids.astype(f"<u{size}").tobytes())
                    total += len(ids)
                    ends.append(total)
                    keys.append(-(2**63) if doc is None else doc)
        for kind, values in (("ends", ends), ("keys", keys)):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(np.array(values, "<i8").tobytes())
        if ends:
            row = {"file": [f"{target}/{name}"], "first_key": [keys[0]], "documents": [len(ends)], "tokens": [total], "id_bytes": [size]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("file", pa.string()), ("first_key", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64()), ("id_bytes", pa.int32())]))

    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    files = staged(ordered.mapInArrow(write, MANIFEST_FIELDS), "token_manifest")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Reads every document back: its key, the number of ids before it in the whole corpus, its ids and their count.

    Each file is read by a task of its own. Local files are memory-mapped. Ids come as unsigned little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = _store(file["file"])
            local = isinstance(store, pafs.LocalFileSystem)
            opened = lambda kind: pa.memory_map(f"{path}.{kind}") if local else store.open_input_file(f"{path}.{kind}")
            with opened("ends") as ends_file, opened("keys") as keys_file, opened("ids") as ids_file:
                ends = np.concatenate([[0], np.frombuffer(ends_file.read(), "<i8")])
                keys = np.frombuffer(keys_file.read(), "<i8")
                size, low = file["id_bytes"], 0
                while low < len(keys):
                    high = max(low + 1, int(np.searchsorted(ends, ends[low] + READ_BYTES // 4, side="right")) - 1)
                    ids_file.seek(int(ends[low]) * size)
                    ids = np.frombuffer(ids_file.read(int(ends[high] - ends[low]) * size), f"<u{size}").astype("<u4")
                    at = ends[low : high + 1] - ends[low]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if k == -(2**63) else k for k in keys[low:high].tolist()], pa.int64()),
                            pa.array(ends[low:high] + file["tokens_before"], pa.int64()),
                            pa.array(np.diff(at), pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                        ],
                        [key, "start", "n_tokens", "ids"],
                    )
                    low = high

    spread = manifest.select("file", "id_bytes", "tokens_before").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, f"{key} bigint, start bigint, n_tokens bigint, ids binary")
