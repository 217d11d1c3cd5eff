"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted. Documents are packed longest first:
each goes into the open bin it fits most tightly, and when none has room a
new bin is opened at the capacity whose cost per expected token is lowest,
counting what the still unpacked shorter documents could add. At the end each
bin shrinks to the smallest permitted length that holds its contents.

Packing needs no shuffle: every task packs the documents of its own input
split, in groups of at most ``GROUP`` pieces, so memory is bounded and a
group leaves only its last few bins partly filled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import read_table

CAPACITIES = (1024, 2048, 4096, 8192, 16384)
GROUP = 200_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention, which grows with the square."""
    return capacity + capacity**2 / 65_536


def best_fit(
    lengths: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``bin, offset`` of each length and ``capacity`` of each bin. No length exceeds the largest capacity."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    ascending = lengths[order[::-1]]
    below = np.concatenate([[0], np.cumsum(ascending)])  # tokens of the k shortest pieces
    chosen, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: list[int] = []
    size: list[int] = []
    rooms: list[tuple[int, int]] = []  # open bins as (free room, bin), sorted
    for done, i in enumerate(order):
        need = int(lengths[i])
        at = bisect_left(rooms, (need, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            left = len(lengths) - done - 1

            def price(c: int) -> float:
                fitting = min(left, int(np.searchsorted(ascending, c - need, "right")))
                return cost(c) / (need + min(c - need, int(below[fitting])))

            room, b = min((c for c in capacities if c >= need), key=price), len(used)
            used.append(0)
            size.append(room)
        chosen[i], offset[i] = b, used[b]
        used[b] += need
        if room > need:
            insort(rooms, (room - need, b))
    return chosen, offset, np.array([capacities[bisect_left(capacities, u)] for u in used], np.int64)


def pack(
    docs: DataFrame,
    length: Column,
    keep: list[str] | None = None,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = sequence_cost,
) -> DataFrame:
    """``row, piece, start, length, bin_id, capacity, offset``: the place of every piece of every document.

    ``length`` is the document's number of tokens; null counts as 0. A
    document longer than the largest capacity is cut into pieces of that
    capacity and a rest; ``start`` is a piece's first token within the
    document, ``offset`` its place in the bin. A document of length 0 takes a
    place of length 0. ``row`` holds the kept columns (all by default);
    repeated rows are packed once each. Bin ids are unique, not consecutive.
    """
    top = max(capacities)
    packed = docs.select(
        F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)]).alias("row"),
        F.greatest(F.coalesce(length.cast("bigint"), F.lit(0)), F.lit(0)).alias("tokens"),
    )
    longs = [T.StructField(n, T.LongType()) for n in ("piece", "start", "length", "bin_id", "capacity", "offset")]
    schema = T.StructType([packed.schema["row"], *longs])

    def place(rows: pa.Array, tokens: np.ndarray, first_bin: int) -> tuple[pa.RecordBatch, int]:
        pieces = np.maximum(1, -(-tokens // top))
        of = np.repeat(np.arange(len(tokens)), pieces)
        piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * top
        lengths = np.minimum(tokens[of] - start, top)
        chosen, offset, capacity = best_fit(lengths, capacities, cost)
        values = [piece, start, lengths, chosen + first_bin, capacity[chosen], offset]
        arrays = [rows.take(pa.array(of)), *map(pa.array, values)]
        return pa.RecordBatch.from_arrays(arrays, names=schema.names), first_bin + len(capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP:
                out, next_bin = place(*_joined(held), next_bin)
                yield out
                held = []
        if held:
            yield place(*_joined(held), next_bin)[0]

    return packed.mapInArrow(run, schema)


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    rows = table.column(0)
    return pa.concat_arrays(rows.chunks), table.column(1).to_numpy()


def byte_tokens(text: Column) -> Column:
    """Length of a text as a byte-level token sequence with its end token."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def pack_documents(docs: DataFrame) -> DataFrame:
    """The places of ``docs`` as byte-level token sequences: ``doc_id`` and the columns of :func:`pack`."""
    return pack(docs, byte_tokens(docs["text"]), keep=["doc_id"]).select("row.doc_id", "*").drop("row")


def packed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each landed document goes in training sequences of permitted lengths."""
    return pack_documents(read_table(spark, base_dir, "documents"))
