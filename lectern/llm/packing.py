"""Documents packed into training sequences of fixed length.

Each document is tokenised and closed with an end token.  Pieces of a whole
sequence are cut off first; what remains is packed by first-fit decreasing:
the longest remainder first, each into the first open sequence with room.  A
tournament tree over the free room of all sequences finds that sequence in
logarithmic time.  Packing runs on its own in random groups of the documents
that a task reads, so no rows are exchanged.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = 5000  # documents that are packed together at most
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Encoder:
    """Byte-level BPE from a vocabulary of ranks."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        return np.array(self.bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size, the bin of capacity ``room`` that takes it and its offset there."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    tree = [room] * (2 * leaves)  # each inner node holds the most room below it
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame, ranks_file: str, length: int = 2048, end_token: int = 1, with_tokens: bool = True
) -> DataFrame:
    """One row for each piece of each document: where it lies in its document and in its sequence.

    Columns: doc_id, start, length, ids_crc32 (of the piece's ids as little-endian
    32-bit numbers), doc_tokens, sequence_id, offset, and with ``with_tokens`` the
    ids as ``tokens``.  ``ranks_file`` is a vocabulary of ranks in tiktoken's format,
    read where the job is started.  A null or empty text is its end token alone.  Rows
    that repeat, also in doc_id, are packed each on their own.  Other columns are ignored.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, whatever the data's size

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        encoder, used, deal = Encoder(ranks.value), 0, np.random.default_rng(partition)
        end = np.array([end_token], dtype="<u4").tobytes()
        for batch in batches:
            for rows in np.array_split(deal.permutation(batch.num_rows), -(-batch.num_rows // GROUP) or 1):
                if not len(rows):
                    continue
                ids = [encoder.encode(t or "") + end for t in batch.column(1).take(pa.array(rows)).to_pylist()]
                tokens = np.array([len(x) // 4 for x in ids])
                count = -(-tokens // length)
                row = np.repeat(np.arange(len(rows)), count)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * length
                size = np.minimum(tokens[row] - start, length)
                bins, offset = first_fit_decreasing(size, length)
                parts = [ids[r][4 * a:4 * (a + n)] for r, a, n in zip(row, start, size)]
                columns = [batch.column(0).take(pa.array(rows[row])), pa.array(start), pa.array(size),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array(tokens[row]),
                           pa.array((partition << 32) + used + bins), pa.array(offset)]
                if with_tokens:
                    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), "<i4"))))
                used += int(bins.max()) + 1
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", tokens array<int>" * with_tokens
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, schema)
