"""Token-id files: every document compressed on its own with one shared dictionary.

A file holds, one after another, a zstandard frame per document (its token
ids as little-endian integers), then an index, then a fixed-size tail:

    frames | index (Arrow stream: doc_id, offset, n_tokens) | dictionary hash (32 bytes)
           | index length (8 bytes) | id width (1 byte) | b"TOKIDS1"

The dictionary is trained on the serialized ids of a sample of documents and
lies beside the files, named by its SHA-256, which every file repeats. It is
what makes frames of short documents small, so any document can be read by
itself: look up its offset and decompress one frame.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from marquee.lineage import land, new_folder
from marquee.llm.files import new_file, open_file
from marquee.llm.tables import read_table

MAGIC = b"TOKIDS1"
TAIL = 32 + 8 + 1 + len(MAGIC)
DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCUMENTS = 500
CACHED_WORDS = 800_000  # half of what an encoder remembers at most


class WordEncoder(dict):
    """Encodes texts with a tokenizer that drops white space, so that each word is encoded once.

    Maps a word to its ids as little-endian bytes. Words are what lies between
    spaces and line feeds; such a tokenizer never joins text across them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        probe = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b\nc", "a", "b", "c")]
        if probe[0] != sum(probe[1:], []):
            raise ValueError(f"{path} does not drop white space")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

        self.older: dict[str, bytes] = {}  # words not met since the cache was last full

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def train_dictionary(docs: DataFrame, encoder: WordEncoder, end_id: int) -> bytes:
    """A zstandard dictionary for the ids of ``docs``, from a sample of ``SAMPLE_DOCUMENTS`` documents.

    Samples too few or too short to train on serve as the dictionary themselves.
    """
    sample = docs.select("text").orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_DOCUMENTS)
    end = np.array([end_id], encoder.dtype).tobytes()
    ids = [encoder.encode(r.text) + end for r in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(ids) or end)[-DICTIONARY_BYTES:].rjust(8, b"\0")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id, text``) in ascending ``doc_id`` order; returns the landed manifest.

    Null and empty texts have the end id only. Rows that repeat a ``doc_id``
    are written once each, ordered by a hash of their text; null ids come
    first. The manifest has, for each file, ``path, part, documents, tokens``
    and the dictionary's path.
    """
    trained = train_dictionary(docs, WordEncoder(tokenizer), end_id)
    digest = hashlib.sha256(trained).digest()
    with new_file(folder, f"dictionary-{digest.hex()}", ".zdict") as (dictionary, out):
        out.write(trained)
    shared = docs.sparkSession.sparkContext.broadcast(trained)
    index_schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "offset", "n_tokens")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        part, offset, counts, index = TaskContext.get().partitionId(), 0, [], []
        with new_file(folder, f"tokens-{part:05d}", ".tok") as (path, out):
            for batch in batches:
                offsets, sizes = [], []
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py()) + end
                    frame = press.compress(ids)
                    out.write(frame)
                    offsets.append(offset)
                    sizes.append(len(ids) // encoder.dtype.itemsize)
                    offset += len(frame)
                columns = [batch.column(0), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())]
                index.append(pa.RecordBatch.from_arrays(columns, schema=index_schema))
                counts += sizes
            written = pa.BufferOutputStream()
            with pa.ipc.new_stream(written, index_schema) as writer:
                for batch in index:
                    writer.write_batch(batch)
            out.write(written.getvalue())
            out.write(digest + (out.tell() - offset).to_bytes(8, "little") + bytes([encoder.dtype.itemsize]) + MAGIC)
        if counts:
            row = {"path": [path], "part": [part], "documents": [len(counts)], "tokens": [sum(counts)], "dictionary": [dictionary]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    manifest = "path string, part bigint, documents bigint, tokens bigint, dictionary string"
    return land(ordered.mapInArrow(run, manifest), "token-manifest")


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks in the same worker find its words encoded."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


class TokenFile:
    """Random and sequential access to one token file."""

    def __init__(self, path: str, dictionary: bytes):
        self.file = open_file(path)
        size = self.file.size()
        tail = self.file.read_at(TAIL, size - TAIL)
        if not tail.endswith(MAGIC) or tail[:32] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        length = int.from_bytes(tail[32:40], "little")
        self.dtype = np.dtype(f"<u{tail[40]}")
        self.index = pa.ipc.open_stream(self.file.read_at(length, size - TAIL - length)).read_all()
        self.ends = self.index.column("offset").to_pylist()[1:] + [size - TAIL - length]
        self.unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, i: int) -> np.ndarray:
        """The ids of the file's ``i``-th document."""
        start = self.index.column("offset")[i].as_py()
        return np.frombuffer(self.unpress.decompress(self.file.read_at(self.ends[i] - start, start)), self.dtype)


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Per document of the files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it, across files;
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    Without ``with_ids`` every frame is read all the same, and ``ids`` is null.
    """
    files = manifest.orderBy("part").collect()
    starts = accumulate([f.tokens for f in files], initial=0)
    places = manifest.sparkSession.createDataFrame(
        [(f.path, f.dictionary, start) for f, start in zip(files, starts)],
        "path string, dictionary string, start bigint",
    ).repartition(max(1, len(files)))
    schema = T.StructType.fromDDL("doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in (p for batch in batches for p in batch.to_pylist()):
            with open_file(place["dictionary"]) as f:
                source = TokenFile(place["path"], f.read())
            start, doc_ids = place["start"], source.index.column("doc_id").to_pylist()
            for first in range(0, len(doc_ids), 500):
                held = []
                for i in range(first, min(first + 500, len(doc_ids))):
                    ids = source.ids(i).astype("<u4")
                    held.append((doc_ids[i], start, len(ids), zlib.crc32(ids), ids.astype(np.int32) if with_ids else None))
                    start += len(ids)
                columns = [pa.array(c, f.type) for c, f in zip(zip(*held), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return places.mapInArrow(run, schema)


def token_files_job(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the landed documents as token files, read them back and report each document's ids.

    ``tokenizer`` is a tokenizers file; by default ``word_bpe_49k.json`` of
    the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read_table(spark, base_dir, "documents"), new_folder(spark, "token-files"), tokenizer)
    return read_token_files(manifest, with_ids=False).drop("ids")
