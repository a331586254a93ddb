"""Ask the whole corpus about many hashes, with few bytes for each.

A corpus has about as many word windows as words, far too many for one table row each. Documents
are dealt into chunks instead. A chunk sends its sorted distinct hashes, packed, to buckets that
each own a range of hashes; a bucket looks at the hashes of all chunks and answers each chunk in
the order of its question. Spark shuffles the packed questions, the answers and, once, the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: text bytes in a chunk and text bytes whose hashes a bucket owns; both bound a task's memory
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """``chunk, doc_id, text`` and the number of leading hash bits that choose a bucket.

    Rows with the same ``doc_id`` share a chunk.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // chunk_bytes))
    bits = max(1, (size // bucket_bytes).bit_length())
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text"), bits


def squeeze(values: np.ndarray) -> bytes:
    """Pack integers: compressed planes of their first, second, ... bytes."""
    import zstandard

    planes = values.view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def expand(packed: bytes, dtype) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    """Pack ascending 64-bit integers by their differences."""
    return squeeze(np.diff(values, prepend=np.uint64(0)))


def expand_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(expand(packed, np.uint64), dtype=np.uint64)


def by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The part of ascending ``keys`` that each bucket owns, in order, without empty ones."""
    bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    for bucket, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        if a < b:
            yield bucket, slice(a, b)


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
