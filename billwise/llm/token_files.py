"""Token-id files: tokenized documents in document order, as patched frame-of-reference blocks.

A file holds the blocks of one range of documents, then an index: where each
block starts, and each document's id and number of token ids. A reader needs
only the index and the blocks that a document lies in.

Layout: coded blocks | block starts (u64) | document ids (i64) | flags of null
document ids (u1) | ids per document (u64) | footer (blocks, documents, token
ids, magic), all little-endian.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, text_batches, work_path
from billwise.llm.frame_codec import BLOCK, decode_blocks, encode_blocks
from billwise.llm.tokens import ID_BYTES, tokenizer_path, word_encoder

END_ID = 2
_FOOTER = struct.Struct("<QQQ8s")
_MAGIC = b"TOKPFOR1"
# Blocks coded or decoded at a time.
_CHUNK = 256 * BLOCK

MANIFEST = "path string, first_doc bigint, documents bigint, token_ids bigint"


def _write_task(batches: Iterator[pa.RecordBatch], folder: str, path: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    end = END_ID.to_bytes(ID_BYTES, "little")
    doc_ids: list[int | None] = []
    counts: list[int] = []
    starts: list[int] = []
    at, open_ids, out, target = 0, [], None, ""

    def write(last: bool) -> None:
        nonlocal at, open_ids
        raw = b"".join(open_ids)
        cut = len(raw) if last else len(raw) // (ID_BYTES * BLOCK) * ID_BYTES * BLOCK
        for block in encode_blocks(np.frombuffer(raw, "<u4", cut // ID_BYTES)):
            starts.append(at)
            at += len(block)
            out.write(block)
        open_ids = [raw[cut:]]

    held = 0
    for ids_in, texts in text_batches(batches):
        if out is None:
            # A name of its own for each attempt: only files in the returned manifest are ever read.
            store, root = fs.FileSystem.from_uri(folder)
            store.create_dir(root, recursive=True)
            name = f"{uuid.uuid4().hex}.tok"
            target = f"{folder}/{name}"
            out = store.open_output_stream(f"{root}/{name}")
        for doc_id, ids in zip(ids_in, encoder.encode(texts), strict=True):
            doc_ids.append(doc_id)
            counts.append(len(ids) // ID_BYTES + 1)
            open_ids += (ids, end)
            held += counts[-1]
        if held >= _CHUNK:
            write(last=False)
            held = 0
    if out is None:
        return
    write(last=True)
    nulls = np.array([d is None for d in doc_ids], "u1")
    out.write(np.array(starts, "<u8").tobytes())
    out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
    out.write(nulls.tobytes())
    out.write(np.array(counts, "<u8").tobytes())
    out.write(_FOOTER.pack(len(starts), len(doc_ids), sum(counts), _MAGIC))
    out.close()
    first = next((d for d in doc_ids if d is not None), None)
    yield pa.RecordBatch.from_arrays(
        [pa.array([target]), pa.array([first], pa.int64()), pa.array([len(doc_ids)]), pa.array([sum(counts)])],
        names=["path", "first_doc", "documents", "token_ids"],
    )


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> list[tuple]:
    """Write ``docs`` (``doc_id``, ``text``) as token files under ``folder``, in ascending ``doc_id`` order.

    Returns one (path, token ids before the file, documents, token ids) per
    file, in document order; a file per task, so the list stays small. Rows
    without an id come first. Rows that repeat an id are all kept, ordered by
    text. A null text has the end id alone. No rows give no files.
    """
    fn = functools.partial(_write_task, folder=folder, path=tokenizer or tokenizer_path())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = [tuple(r) for r in ordered.mapInArrow(fn, MANIFEST).collect()]
    files.sort(key=lambda f: (f[1] is not None, f[1] or 0))
    before, out = 0, []
    for path, _, documents, token_ids in files:
        out.append((path, before, documents, token_ids))
        before += token_ids
    return out


def _read_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            store, where = fs.FileSystem.from_uri(path)
            with store.open_input_file(where) as f:
                yield from _read_file(f, before)


def _read_file(f: pa.NativeFile, before: int) -> Iterator[pa.RecordBatch]:
    size = f.size()
    n_blocks, n_docs, n_ids, magic = _FOOTER.unpack(f.read_at(_FOOTER.size, size - _FOOTER.size))
    if magic != _MAGIC:
        raise ValueError("not a token file")
    index_size = 8 * n_blocks + 17 * n_docs
    index_at = size - _FOOTER.size - index_size
    index = f.read_at(index_size, index_at)
    starts = np.append(np.frombuffer(index, "<u8", n_blocks), index_at).astype(np.int64)
    doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * n_blocks)
    nulls = np.frombuffer(index, "u1", n_docs, 8 * (n_blocks + n_docs)).astype(bool)
    counts = np.frombuffer(index, "<u8", n_docs, 8 * n_blocks + 9 * n_docs).astype(np.int64)
    ends = np.cumsum(counts)
    have, done = b"", 0  # bytes of ids decoded and not returned yet; documents returned
    have_at = 0
    for b in range(0, n_blocks, _CHUNK // BLOCK):
        e = min(n_blocks, b + _CHUNK // BLOCK)
        raw = f.read_at(int(starts[e] - starts[b]), int(starts[b]))
        ids = decode_blocks(raw, starts[b:e] - starts[b], min(n_ids - b * BLOCK, (e - b) * BLOCK))
        have += ids.astype("<u4").tobytes()
        until = int(np.searchsorted(ends, min(n_ids, e * BLOCK), side="right"))
        if until == done:
            continue
        parts = [
            have[int(s - have_at) * ID_BYTES : int(t - have_at) * ID_BYTES]
            for s, t in zip(ends[done:until] - counts[done:until], ends[done:until])
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[done:until], mask=nulls[done:until]),
                pa.array(ends[done:until] - counts[done:until] + before),
                pa.array(counts[done:until]),
                pa.array(parts, pa.binary()),
            ],
            names=["doc_id", "start", "n_tokens", "ids"],
        )
        have = have[int(ends[until - 1] - have_at) * ID_BYTES :]
        have_at, done = int(ends[until - 1]), until


def read_token_files(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``."""
    listed = spark.createDataFrame([f[:2] for f in files], "path string, before bigint")
    return listed.repartition(max(1, len(files))).mapInArrow(
        _read_task, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each one as read back, with a checksum of its ids."""
    files = write_token_files(read_table(spark, folder, "documents"), work_path(spark, "token-files"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
