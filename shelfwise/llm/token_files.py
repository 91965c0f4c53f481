"""Flat binary files of token ids, written in document order and read by memory mapping.

A file set has two files for each of its parts: ``.ids``, all token ids end to
end as unsigned 16- or 32-bit integers (the smallest that holds the vocabulary),
and ``.index``, for each document its id and the 64-bit offset at which its
tokens end within the part. A small table, the manifest, lists the parts in order. The offset
of a part in the whole set is the sum of the parts before it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import TextEncoder
from .words import binary_rows, once_per_worker

MANIFEST_SCHEMA = "part int, path string, dtype string, docs long, ids long"
ROW_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

#: Stands for a null document id in an index file.
NO_ID = np.iinfo(np.int64).min

#: Bytes of ids that a reading task hands over at once.
BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _mapped(path: str, dtype) -> np.ndarray:
    """The file as an array: mapped into memory on a local or mounted file system, else read."""
    files, name = _open(path)
    if not files.get_file_info(name).size:
        return np.zeros(0, dtype=dtype)
    if isinstance(files, arrow_fs.LocalFileSystem):
        return np.memmap(name, dtype=dtype, mode="r")
    return np.frombuffer(files.open_input_file(name).read(), dtype=dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents (``doc_id``, ``text``) under ``folder``; returns the manifest.

    Documents are ordered by id over all parts, null ids first and repeated
    ids in any order; each gets ``end_id`` after the ids of its text (null text:
    only that). ``folder`` must be shared by all executors. A repeated task
    writes new files, and the manifest names those of the attempt that counted.
    """
    spark = docs.sparkSession
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(TextEncoder, tokenizer_path)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}"
        files, name = _open(path)
        files.create_dir(_open(folder)[1])
        docs_written = total = 0
        with files.open_output_stream(f"{name}.ids") as ids_file, files.open_output_stream(f"{name}.index") as index:
            for batch in batches:
                doc_ids = batch.column(0).fill_null(NO_ID).to_numpy()
                for lo, hi, ids, counts in encoder.encode(batch.column(1)):
                    ids_file.write(np.insert(ids, np.cumsum(counts), end_id).tobytes())
                    ends = total + np.cumsum(counts + 1)
                    index.write(np.stack((doc_ids[lo:hi], ends), 1).astype("<i8").tobytes())
                    docs_written, total = docs_written + hi - lo, int(ends[-1])
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [path], "dtype": [encoder.dtype.str],
            "docs": [docs_written], "ids": [total]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.selectExpr("cast(doc_id as long) doc_id", "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read a file set back: per document its ids (as unsigned 32-bit integers) and where they start in the set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _mapped(f"{row['path']}.ids", row["dtype"])
                doc_ids, ends = _mapped(f"{row['path']}.index", "<i8").reshape(-1, 2).T
                starts = np.concatenate(([0], ends[:-1]))
                lo = 0
                while lo < len(ends):
                    hi = int(np.searchsorted(ends, starts[lo] + BATCH_BYTES // 4, side="right"))
                    hi = max(hi, lo + 1)
                    counts = ends[lo:hi] - starts[lo:hi]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[lo:hi], mask=doc_ids[lo:hi] == NO_ID), pa.array(starts[lo:hi] + row["base"]),
                        pa.array(counts), binary_rows(ids[starts[lo]:ends[hi - 1]].astype("<u4"), counts).cast(pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])
                    lo = hi

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    based = manifest.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return based.repartition(parts).mapInArrow(read, ROW_SCHEMA)
