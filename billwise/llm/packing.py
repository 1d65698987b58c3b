"""Hierarchical multi-length packing of tokenized documents into training windows.

Documents go to context-size tiers by what is left of them after whole longest
windows have been cut off. Each tier's windows are then packed from the longest
remainder down, and the gap left in a window is filled with shorter remainders,
the last of which may be cut. Windows of one tier are dealt into step groups
of an equal number of tokens.
"""

from __future__ import annotations

import functools
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, text_batches
from billwise.llm.tokens import ID_BYTES, tokenizer_path, word_encoder

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 8 * 2048
END_ID = 1

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("tier", pa.int32()),
        ("step_group", pa.int64()),
    ]
)


class Packer:
    """Packs pieces, added document by document, into windows; memory holds ``pool`` remainders."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, first_id: int = 0, pool: int = 512):
        self.tiers = sorted(tiers)
        self.longest = self.tiers[-1]
        self.step_tokens = step_tokens
        self.next_sequence = self.next_group = first_id
        self.groups: dict[int, tuple[int, int]] = {}
        self.pool_size = pool
        # Remainders as (length, arrival, doc, start), shortest first.
        self.pool: list[tuple] = []
        self.arrived = 0

    def add(self, doc: tuple, n_tokens: int) -> Iterator[tuple]:
        """Windows completed by adding a document of ``n_tokens`` ids."""
        whole = n_tokens - n_tokens % self.longest
        for at in range(0, whole, self.longest):
            yield self._window([(self.longest, doc, at)], self.longest)
        if n_tokens > whole:
            self._hold(n_tokens - whole, doc, whole)
        if len(self.pool) >= self.pool_size:
            yield from self._pack(keep=self.pool_size // 2)

    def finish(self) -> Iterator[tuple]:
        """Windows of all that is left. The last tokens end in windows of a power of two, which need no padding."""
        yield from self._pack(keep=0)

    def _hold(self, length: int, doc: tuple, start: int) -> None:
        self.arrived += 1
        insort(self.pool, (length, self.arrived, doc, start))

    def _pack(self, keep: int) -> Iterator[tuple]:
        left = sum(p[0] for p in self.pool)
        while self.pool and len(self.pool) >= keep:
            longest = self.pool[-1][0]
            size = next(t for t in self.tiers if t >= longest)
            if left < size:
                size = 1 << (left.bit_length() - 1)
            pieces, gap = [], size
            while gap:
                # The longest remainder that fits the gap; if none does, a part of the shortest.
                at = max(0, bisect_right(self.pool, (gap, float("inf"))) - 1)
                length, _, doc, start = self.pool.pop(at)
                if length > gap:
                    self._hold(length - gap, doc, start + gap)
                    length = gap
                pieces.append((length, doc, start))
                gap -= length
            left -= size
            yield self._window(pieces, size)

    def _window(self, pieces: list[tuple], size: int) -> tuple:
        group, room = self.groups.get(size, (0, 0))
        if room < size:
            group, room = self.next_group, max(size, self.step_tokens)
            self.next_group += 1
        self.groups[size] = (group, room - size)
        self.next_sequence += 1
        return self.next_sequence - 1, size, group, pieces


def _pack_task(batches: Iterator[pa.RecordBatch], path: str, tiers: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    end = END_ID.to_bytes(ID_BYTES, "little")
    # Ids are unique across tasks: the partition's number leads.
    packer = Packer(tiers, first_id=TaskContext.get().partitionId() << 40)
    rows: list[tuple] = []

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA, strict=True)], schema=SCHEMA
        )
        rows.clear()
        return batch

    def lay(windows: Iterator[tuple]) -> None:
        for sequence, size, group, pieces in windows:
            offset = 0
            for length, (doc_id, ids), start in pieces:
                part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                rows.append((doc_id, start, length, part, len(ids) // ID_BYTES, sequence, offset, size, group))
                offset += length

    for doc_ids, texts in text_batches(batches):
        for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
            ids += end
            lay(packer.add((doc_id, ids), len(ids) // ID_BYTES))
        if len(rows) >= 1000:
            yield flush()
    lay(packer.finish())
    if rows:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document in a training window.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    document's ids, closed by the end id 1, are laid into windows whose sizes
    are powers of two, so all windows are full. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit values. A null or empty text gives the end id
    alone; repeated rows are packed once each; an empty table gives no rows.
    Each task packs its own documents, so nothing is shuffled, and a retried
    task makes the same windows from the same rows.
    """
    path = tokenizer or tokenizer_path()
    fn = functools.partial(_pack_task, path=path, tiers=tiers)
    return docs.select("doc_id", "text").mapInArrow(
        fn,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, tier int, step_group bigint",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "tier", "step_group",
    )
