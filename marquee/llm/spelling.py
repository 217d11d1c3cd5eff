"""Spelling variants: groups the words of a corpus under the form most writers use.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are found without comparing words with each other: each
word's edits are generated and looked up in Bloom filters of the vocabulary,
one for each word length, whose blocks are single 64-bit words. Edits that the
filters let through meet the vocabulary in an exact join, which removes the
false ones.

Words are of the letters ``A-Z a-z À-ÿ``, so each letter is one byte here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.lineage import land

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_WORD = 16  # of a filter; words of more letters have more edits and get a bit per letter
SLICE = 1 << 22  # blocks that are broadcast at once (32 MB); larger filters are looked up slice by slice
HELD = 200_000  # words that a task gathers
LETTERS = 1 << 18  # whose edits a task generates at once


def word_rows(docs: DataFrame, text: str = "text", keep: Sequence[str] = (), min_length: int = 7) -> DataFrame:
    """One row per occurrence of a word of at least ``min_length`` letters: the kept columns and ``word``.

    Only A-Z are lower-cased. Null and empty texts have no words.
    """
    runs = docs.select(*keep, F.explode(F.regexp_extract_all(docs[text], F.lit(f"([A-Za-zÀ-ÿ]{{{min_length},}})"))).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The vocabulary of ``words``: each ``word`` of enough letters and occurrences, and its count ``n``."""
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def spelling_variants(vocabulary: DataFrame, ratio: float = 10) -> DataFrame:
    """For each word the spelling it stands for, judged by how often its near words occur.

    ``vocabulary`` has distinct words and their counts ``n``. Returns ``word``,
    ``form`` (its most frequent near word, of equals the first in code-point
    order, if that occurs at least ``ratio`` times as often; else null),
    ``root`` (where following the forms ends; the word itself without a form),
    ``n``, ``n_near`` (how many words are near) and ``form_n``. Null words are
    left out; an empty vocabulary gives an empty table.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = land(vocabulary.select("word", "n").where(F.col("word").isNotNull()), "vocabulary")
    pairs = near_pairs(words)
    both = F.explode(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")), F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    best = pairs.select(both.alias("p")).select("p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    judged = words.join(best, "word", "left")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    judged = land(
        judged.select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")),
        "word-forms",
    )
    roots = _roots(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), words, ratio)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, words: DataFrame, ratio: float) -> DataFrame:
    """Follow each word's forms to the last: every step makes the known paths twice as long.

    Counts grow by ``ratio`` from form to form, which bounds the length of a path.
    """
    least, most = words.agg(F.min("n"), F.max("n")).first()
    length = int(math.log(max(1, most or 1) / max(1, least or 1), ratio) + 1e-9)
    for _ in range(math.ceil(math.log2(length)) if length > 1 else 0):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = land(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return forms


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: ``word, n, other, other_n``. ``words`` has distinct words."""
    letters = _latin(F.col("word")).alias("letters")
    sizes = {r.size: r.words for r in words.groupBy(F.char_length("word").alias("size")).agg(F.count("*").alias("words")).collect()}
    starts, total = {}, 0
    for size, count in sorted(sizes.items()):
        bits = max(0, math.ceil(math.log2(count * max(BITS_PER_WORD, size) / 64)))
        starts[size] = (total, bits)
        total += 1 << bits
    blocks = words.select(letters).mapInArrow(_filter_blocks(starts), "block bigint, bits bigint")
    blocks = land(blocks.groupBy("block").agg(F.bit_or("bits").alias("bits")), "word-filter")
    alphabet = sorted(r.letter for r in words.select(letters).mapInArrow(_alphabet, "letter int").distinct().collect())
    found = None
    for first in range(0, total, SLICE):
        part = blocks.where((F.col("block") >= first) & (F.col("block") < first + SLICE)).toArrow()
        held = np.zeros(min(SLICE, total - first), np.uint64)
        held[part.column("block").to_numpy() - first] = part.column("bits").to_numpy().view(np.uint64)
        probe = _probe(words.sparkSession.sparkContext.broadcast(held), first, starts, alphabet)
        edits = words.select(letters, "n").mapInArrow(probe, "edit binary, letters binary, n bigint")
        found = edits if found is None else found.unionByName(edits)
    if found is None:
        return words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    text = lambda c: F.decode(F.col(c), "ISO-8859-1")
    found = found.select(text("edit").alias("other"), text("letters").alias("word"), "n")
    return found.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def _latin(word: Column) -> Column:
    return F.encode(word, "ISO-8859-1")


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length, the places of its words in ``column`` and their letters as rows of a matrix."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data, sizes = np.frombuffer(column.buffers()[2] or b"", np.uint8), np.diff(offsets)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, data[offsets[rows, None] + np.arange(size)]


def _binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix).tobytes())])


def _alphabet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = [np.unique(matrix) for _, matrix in _matrices(batch.column(0))]
        if letters:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(letters)).astype(np.int32))], names=["letter"])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _factors(size: int) -> np.ndarray:
    """A word's hash is the sum of its letters, each times the factor of its place."""
    return _mix(np.arange(1, size + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)


def _blocks(hashes: np.ndarray, start: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash, and the hash's bits for the places within it."""
    mixed = _mix(hashes)
    block = (mixed >> np.uint64(64 - bits)).astype(np.int64) + start if bits else np.full(len(mixed), start)
    return block, mixed >> np.uint64(8)


_PLACES = [np.uint64(shift) for shift in (0, 6, 12, 18)]


def _bit(places: np.ndarray, shift: np.uint64) -> np.ndarray:
    return np.uint64(1) << ((places >> shift) & np.uint64(63))


def _filter_blocks(starts: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _matrices(batch.column(0)):
                block, places = _blocks(matrix.astype(np.uint64) @ _factors(matrix.shape[1]), *starts[matrix.shape[1]])
                bits = np.bitwise_or.reduce([_bit(places, shift) for shift in _PLACES])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    return run


def _probe(shared, first: int, starts: dict[int, tuple[int, int]], alphabet: list[int]):
    """Generate the edits of words and keep those that the filter's slice from block ``first`` on lets through.

    Of two words that differ by a replaced letter, the one with the smaller
    letter generates the other; of two that differ in length, the longer one.
    """

    total = sum(1 << bits for _, bits in starts.values())

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        held = shared.value
        block, places = _blocks(hashes, *starts[size])
        rows = None
        if len(held) < total:
            rows = np.flatnonzero((block >= first) & (block < first + len(held)))
            block, places = block[rows] - first, places[rows]
        found = held[block]
        for shift in _PLACES:
            passed = np.flatnonzero((found >> ((places >> shift) & np.uint64(63))) & np.uint64(1))
            rows, found, places = passed if rows is None else rows[passed], found[passed], places[passed]
        return rows

    def edits(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = matrix.shape[1]
        factors, wide = _factors(size), matrix.astype(np.uint64)
        parts = wide * factors
        order = np.argsort(matrix, axis=None, kind="stable")
        letters = matrix.ravel()[order]
        rest = (parts.sum(axis=1, dtype=np.uint64)[:, None] - parts).ravel()[order]
        factor = factors[order % size]
        for letter in alphabet:
            smaller = int(np.searchsorted(letters, letter))
            if smaller and len(hits := known(rest[:smaller] + np.uint64(letter) * factor[:smaller], size)):
                rows, places = np.divmod(order[hits], size)
                edited = matrix[rows]
                edited[np.arange(len(rows)), places] = letter
                yield rows, edited
        if size - 1 in starts:
            before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
            moved = np.zeros_like(parts)
            moved[:, 1:] = wide[:, 1:] * factors[:-1]
            after = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)
            last = np.ones(matrix.shape, bool)  # of equal letters in a row; each of them leaves the same word
            last[:, :-1] = matrix[:, :-1] != matrix[:, 1:]
            order = np.flatnonzero(last)
            hits = known((before + after).ravel()[order], size - 1)
            rows, places = np.divmod(order[hits], size)
            yield rows, matrix[rows][np.arange(size) != places[:, None]].reshape(-1, size - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            counts = table.column(1)
            for places, matrix in _matrices(table.column(0)):
                step = max(1, LETTERS // max(1, matrix.shape[1]))
                for at in range(0, len(matrix), step):
                    some, held = matrix[at : at + step], counts.take(pa.array(places[at : at + step]))
                    for rows, edited in edits(some):
                        yield pa.RecordBatch.from_arrays([_binary(edited), _binary(some[rows]), held.take(pa.array(rows))], names=["edit", "letters", "n"])

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``HELD``, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= HELD:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)
