"""Write token ids to compressed shard files from which single documents can be read.

A shard holds documents in ascending id order. It is a sequence of independent zstandard frames
of a few hundred documents each, an index frame that decompressors skip, and a trailing seek
table in zstandard's seekable layout: each frame's compressed size, plain size and checksum.
A reader takes the table from the end of the file and decompresses only the frames it needs.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import slices
from visitlens.session import work_dir

#: ids in a frame before it is closed; a document is never split
FRAME_IDS = 200_000
#: text bytes for each shard file
SHARD_TEXT_BYTES = 64 << 20
#: distinct words whose ids a worker keeps
KEPT_WORDS = 900_000

_SKIPPED, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NULL_ID = -(1 << 63)

#: how byte-level BPE vocabularies split text before merging
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: characters whose classes every Unicode version agrees on
_PLAIN = regex.compile(r"[\t\n\r -~\xa1-ɏ]*")


class WordIds(dict):
    """Ids of words that follow a space, as bytes, computed on first use.

    No piece of a byte-level vocabulary crosses from a character into a space after it, so a
    text's ids are its words' ids in a row. A word that ends in white space, or is empty, has
    None: there the white space around it belongs together.
    """

    def __init__(self, tokenizer, dtype):
        super().__init__()
        self.tokenizer, self.dtype, self.pieces = tokenizer, dtype, {}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        self.symbols = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def merged(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self.symbols)
        return np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], self.dtype).tobytes()

    def piece(self, text: str) -> bytes:
        if (ids := self.pieces.get(text)) is None:
            ids = self.pieces[text] = self.merged(text)
        return ids

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[-1].isspace():
            ids = None
        elif _PLAIN.fullmatch(word):
            first, *rest = _SPLIT.findall(" " + word)
            if not rest:
                ids = self.merged(first)
            elif first[-1].isspace():
                ids = b"".join(map(self.piece, [first, *rest]))
            else:  # the same word without what follows it
                ids = self[first[1:]] + b"".join(map(self.piece, rest))
        else:
            ids = self.whole(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
            self.pieces.clear()
        first, *rest = text.split(" ")
        ids = list(map(self.__getitem__, rest))
        if None in ids or not first or first[-1].isspace():
            return self.whole(text)
        return self.whole(first) + b"".join(ids)


@cache
def _word_ids(path: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return WordIds(tokenizer, np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder, given as a path or as a URI of any store."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), os.path.abspath(uri))


def write_shard(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs, in order, to a binary stream; returns documents and ids."""
    import xxhash
    import zstandard

    compressor = zstandard.ZstdCompressor(level=1)
    table, index, n_docs, n_ids = [], [], 0, 0

    def close(frame):
        plain = b"".join([struct.pack("<I", len(frame)),
                          np.array([_NULL_ID if d is None else d for d, _ in frame], "<i8").tobytes(),
                          np.array([len(x) // width for _, x in frame], "<u4").tobytes(), *[x for _, x in frame]])
        packed = compressor.compress(plain)
        out.write(packed)
        table.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        index.append((_NULL_ID if frame[0][0] is None else frame[0][0], n_ids))

    frame, size = [], 0
    for doc, ids in documents:
        frame.append((doc, ids))
        size += len(ids) // width
        n_docs += 1
        if size >= FRAME_IDS:
            close(frame)
            n_ids, frame, size = n_ids + size, [], 0
    if frame:
        close(frame)
        n_ids += size
    content = struct.pack("<I", width) + np.array(index, "<i8").tobytes()
    out.write(struct.pack("<II", _SKIPPED, len(content)) + content)
    table.append((8 + len(content), 0, 0))
    entries = np.array(table, "<u4").tobytes() + struct.pack("<IBI", len(table), 0x80, _SEEKABLE)
    out.write(struct.pack("<II", _SEEK_TABLE, len(entries)) + entries)
    return n_docs, n_ids


class ShardReader:
    """Random access to a shard: ``read()`` yields all documents, ``read(doc_id)`` those of one id."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        n, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("not a token shard: it has no seek table")
        self.table = np.frombuffer(self._at(end - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        content = self._at(int(self.starts[n - 1]) + 8, int(self.table[-1, 0]) - 8)
        self.width = struct.unpack_from("<I", content)[0]
        self.index = np.frombuffer(content[4:], "<i8").reshape(-1, 2)

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def read(self, doc_id: int | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yields ``(doc_id, position of its first id in the shard, ids)``."""
        import xxhash
        import zstandard

        first, last = 0, len(self.index)
        if doc_id is not None:
            first = max(0, int(np.searchsorted(self.index[:, 0], doc_id, "left")) - 1)
            last = int(np.searchsorted(self.index[:, 0], doc_id, "right"))
        for k in range(first, last):
            plain = zstandard.ZstdDecompressor().decompress(
                self._at(int(self.starts[k]), int(self.table[k, 0])), max_output_size=int(self.table[k, 1]))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.table[k, 2]:
                raise ValueError(f"frame {k} of the shard is damaged")
            n = struct.unpack_from("<I", plain)[0]
            docs = np.frombuffer(plain, "<i8", n, 4)
            ends = np.cumsum(np.frombuffer(plain, "<u4", n, 4 + 8 * n), dtype=np.int64)
            ids = np.frombuffer(plain, f"<u{self.width}", -1, 4 + 12 * n)
            for doc, a, b in zip(docs.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                if doc_id is None or doc == doc_id:
                    yield None if doc == _NULL_ID else doc, int(self.index[k, 1]) + a, ids[a:b]


def _write(tokenizer: str, folder: str, end_id: int, batches):
    words = _word_ids(tokenizer)
    end = np.array([end_id], words.dtype).tobytes()
    shard, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
    store, path = open_folder(folder)
    target = f"{path}/shard-{shard:06d}.zst"
    documents = ((doc, words.encode(text or "") + end) for batch in slices(batches)
                 for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))
    # a lost or repeated attempt never leaves a partial shard under the final name
    with store.open_output_stream(f"{target}.{attempt}") as out:
        n_docs, n_ids = write_shard(out, documents, np.dtype(words.dtype).itemsize)
    store.move(f"{target}.{attempt}", target)
    yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [os.path.basename(target)], "n_docs": [n_docs], "n_ids": [n_ids]})


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> list:
    """Encode every text with a ``tokenizers`` file and write shards to ``folder``.

    ``end_id`` follows each document. Documents are in ascending ``doc_id`` order, nulls first
    and repeated ids by text, over all shards. A null text counts as empty; other columns are
    ignored; an empty table gives one shard without documents or none. ``folder`` must be
    visible to every executor. Returns one row per shard: ``shard, file, n_docs, n_ids``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_TEXT_BYTES), min(docs.sparkSession.sparkContext.defaultParallelism, size >> 20))
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    written = (docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(partial(_write, tokenizer, folder, end_id), "shard long, file string, n_docs long, n_ids long"))
    return sorted(written.collect())


def _read(folder: str, batches):
    store, path = open_folder(folder)
    for batch in batches:
        for file, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
            with store.open_input_file(f"{path}/{file}") as source:
                rows = []
                for doc, at, ids in ShardReader(source).read():
                    rows.append((doc, before + at, len(ids), zlib.crc32(ids.astype("<u4"))))
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)


def _rows(rows):
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, folder: str, shards: list) -> DataFrame:
    """Read shards back: per document its first id's position over all shards, its number of ids
    and their CRC-32 as little-endian unsigned 32-bit integers."""
    rows, before = [], 0
    for s in shards:
        rows.append((s["file"], before))
        before += s["n_ids"]
    files = spark.createDataFrame(rows, "file string, before long").repartition(max(1, len(rows)))
    return files.mapInArrow(partial(_read, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents to a new folder in the session's shared storage and index them."""
    folder = work_dir(docs.sparkSession, "token-files")
    return token_file_index(docs.sparkSession, folder, write_token_files(docs, tokenizer, folder))
