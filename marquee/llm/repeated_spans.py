"""Exact removal of passages that repeat across documents, with a family of sparse suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id is removed. Suffixes are sampled: of all suffixes
starting within a window, the one whose first ``GRAM`` bytes have the smallest
hash is an *anchor*. The choice depends on the window's bytes alone, so equal
strings of ``LENGTH`` bytes share their anchors, and comparing anchors finds
every repeat while indexing one suffix in eighteen.

1. Documents are gathered into blocks. Each block's anchors are sorted and
   dealt to shards by hash, where a logarithmic family of sorted arrays indexes
   them: a new array is a level of its own, and levels of like size merge.
2. Looking a block up in the family tells for each anchor whether its whole
   surroundings occur in an earlier document. Anchors that match an earlier
   one with other surroundings lie at the edge of a repeat; only for those are
   the surroundings themselves compared, string by string, in shards by the
   string's hash. A string counts once per block, so one that very many documents
   share is no large group.
3. The blocks are read once more to cut the spans. They are a bucketed table,
   so the findings are joined to them without moving any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.lineage import land, land_by
from marquee.llm.shingles import mixed
from marquee.llm.tables import read_table, returning_memory

LENGTH, GRAM = 50, 16
REACH = LENGTH - GRAM  # an anchor lies up to this many bytes into a string
HALF = REACH // 2  # every string reaches this many bytes beyond its anchor on one side at least
AROUND = REACH + LENGTH  # bytes of all strings that hold an anchor
BLOCK_BYTES = 3 << 20
PIECE = 1 << 18  # bytes whose hashes are in memory at once
SHARD_BYTES = 16 << 20  # text per shard of the index
LAST = np.iinfo(np.int64).max
_GAP = b"\xff" * AROUND  # between texts; this byte occurs in no UTF-8 text
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0xD6E8FEB86659FD93


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _windows(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    done = 1
    while done * 2 <= size:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[: len(values) - (size - done)], values[size - done :]) if done < size else values


class Block:
    """The texts of a block as one byte array, with gaps between them, and the anchors in it."""

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").encode() for t in texts]
        self.sizes = np.array([len(e) for e in encoded], np.int64)
        self.starts = np.cumsum(self.sizes + AROUND) - self.sizes
        self.data = np.frombuffer(_GAP + _GAP.join(encoded) + _GAP, np.uint8)

    def anchors(self) -> tuple[np.ndarray, ...]:
        """Position, key (hash of the anchor's gram), hash of the surroundings and of the near left and right of each anchor.

        A string that holds the anchor also holds its near left or its near right.
        """
        whole = np.zeros(len(self.data) + 1, np.int32)  # 1 where a string of LENGTH bytes lies within one text
        fits = self.sizes >= LENGTH
        whole[self.starts[fits]] += 1
        whole[self.starts[fits] + self.sizes[fits] - LENGTH + 1] -= 1
        whole, end = np.cumsum(whole) > 0, len(self.data) - LENGTH + 1
        parts = [self._anchors(whole, at, min(at + PIECE, end)) for at in range(REACH, end, PIECE)]
        return tuple(np.concatenate(values) for values in zip(*parts))

    def _anchors(self, whole: np.ndarray, first: int, end: int) -> tuple[np.ndarray, ...]:
        """The anchors from position ``first`` up to ``end``."""
        first -= REACH
        grams, size = _CODES[self.data[first : end + LENGTH - 1]], 1
        while size < GRAM:
            grams, size = grams[:-size] * _power(size) + grams[size:], size * 2
        keys = mixed(grams)
        order = (keys >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        least = _windows(order, REACH + 1, np.minimum)
        least[~whole[first : first + len(least)]] = 0
        at = np.flatnonzero(_windows(least, REACH + 1, np.maximum) == order[REACH : len(least)]) + REACH
        around, step = np.zeros(len(at), np.uint64), GRAM
        for k in [*range(0, AROUND - GRAM, step), AROUND - GRAM]:
            around = around * _power(GRAM) + grams[at - REACH + k]
        left, right = (
            (mixed((grams[a] * _power(GRAM) + grams[b]) * _power(GRAM) + grams[c]) >> np.uint64(32)).astype("<u4")
            for a, b, c in ((at - HALF, at - HALF + GRAM, at), (at, at + GRAM, at + HALF))
        )
        return at + first, keys[at], mixed(around), left, right

    def removed(self, covered: np.ndarray) -> list[np.ndarray]:
        """For each text the (start, end) of its removed runs; ``covered`` holds the distinct starts of repeated strings."""
        change = np.zeros(len(self.data) + 1, np.int32)
        change[covered] += 1
        change[covered + LENGTH] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        runs = edges.reshape(-1, 2)
        cuts = np.searchsorted(runs[:, 0], self.starts)
        parts = np.split(runs, cuts[1:]) if len(cuts) else []
        return [part - start for part, start in zip(parts, self.starts)]

    def narrowed(self, i: int, cuts: np.ndarray) -> np.ndarray:
        """The cuts of text ``i`` without characters they cover in part."""
        own = self.data[self.starts[i] : self.starts[i] + self.sizes[i]]
        bounds = np.append(np.flatnonzero((own & 0xC0) != 0x80), len(own))  # where characters start
        starts = bounds[np.searchsorted(bounds, cuts[:, 0])]
        ends = bounds[np.searchsorted(bounds, cuts[:, 1], "right") - 1]
        return np.stack([starts, ends], 1)[starts < ends]


class Family:
    """A logarithmic family of sorted arrays: each surroundings hash with the smallest id it occurs in."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        """Add a batch as a level; the last levels merge while the last but one is at most twice as large."""
        self.levels.append(smallest_ids(hashes, ids))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            newer, older = self.levels.pop(), self.levels.pop()
            self.levels.append(smallest_ids(*(np.concatenate(pair) for pair in zip(older, newer))))

    def first(self, hashes: np.ndarray) -> np.ndarray:
        """The smallest id in which each hash occurs."""
        out = np.full(len(hashes), LAST)
        for known, ids in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            out = np.where(known[at] == hashes, np.minimum(out, ids[at]), out)
        return out


def smallest_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, each with its smallest id."""
    order = np.argsort(hashes, kind="stable")  # linear where sorted arrays follow one another
    hashes = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    return hashes[new], np.minimum.reduceat(ids[order], new) if len(new) else ids[:0]


class Findings:
    """A block's anchors, and what is known of their surroundings."""

    def __init__(self, docs: pa.Table):
        self.texts = Block(docs.column("text").to_pylist())
        ids = docs.column("id").to_numpy()
        self.at, keys, around, left, right = self.texts.anchors()
        self.own = ids[np.searchsorted(self.texts.starts, self.at, "right") - 1]
        self.around, self.sample, self.inverse = np.unique(around, return_index=True, return_inverse=True)
        self.first = np.full(len(self.around), LAST)
        np.minimum.at(self.first, self.inverse, self.own)
        self.keys, self.left, self.right = keys[self.sample], left[self.sample], right[self.sample]

    def shards(self, shards: int) -> Iterator[tuple[int, np.ndarray]]:
        """The distinct surroundings of each shard; an anchor's key decides."""
        shard = (self.keys % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part):
                yield int(shard[part[0]]), part

    def learn(self, shards: int, answers: dict[int, bytes]) -> None:
        """Take in the index's answers: 1 occurs in an earlier document, 2 and 4 near left and right have others too."""
        answer = np.zeros(len(self.around), np.uint8)
        for shard, part in self.shards(shards):
            answer[part] = np.frombuffer(answers[shard], np.uint8)
        self.earlier, self.edge = (answer & 1).astype(bool), np.where(answer & 1, 0, answer)

    def edge_strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Surroundings at edges, the hashes of their strings (one column each), and which of these can repeat."""
        part = np.flatnonzero(self.edge)
        # Of equal surroundings the sample may lie in a later document: its bytes are the same.
        hashes, within = string_hashes(self.texts.data[(self.at[self.sample[part]] - REACH)[:, None] + np.arange(AROUND)])
        starts, edge = np.arange(REACH + 1), self.edge[part][:, None]
        return part, hashes, within & (((edge & 2 > 0) & (starts <= REACH - HALF)) | ((edge & 4 > 0) & (starts >= HALF)))

    def smallest_at_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct strings at edges, each with the smallest id it has in this block."""
        part, hashes, within = self.edge_strings()
        return smallest_ids(hashes[within], np.broadcast_to(self.first[part][:, None], within.shape)[within])

    def covered(self, strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Starts of the repeated strings; ``strings`` at edges occur in other blocks' documents with smaller ``ids``."""
        everywhere = self.earlier[self.inverse] | (self.own > self.first[self.inverse])
        mask = np.zeros(len(self.around), np.uint64)
        part, hashes, within = self.edge_strings()
        if len(part):
            owners = np.broadcast_to(self.first[part][:, None], within.shape)[within]
            known, first = smallest_ids(np.concatenate([hashes[within], strings]), np.concatenate([owners, ids]))
            for k in range(REACH + 1):
                at = np.minimum(np.searchsorted(known, hashes[:, k]), len(known) - 1)
                repeated = within[:, k] & (first[at] < self.first[part])
                mask[part[repeated]] |= np.uint64(1 << k)
        mask = np.where(everywhere, np.uint64(LAST), mask[self.inverse])
        some = np.flatnonzero(mask)
        anchor, mask = self.at[some], mask[some]
        owner = np.searchsorted(self.texts.starts, anchor, "right") - 1
        low, high = self.texts.starts[owner], (self.texts.starts + self.texts.sizes - LENGTH)[owner]
        repeated = np.zeros(len(self.texts.data), bool)
        for k in range(REACH + 1):
            at = anchor - REACH + k
            repeated[at[((mask >> np.uint64(k)) & np.uint64(1)).astype(bool) & (at >= low) & (at <= high)]] = True
        return np.flatnonzero(repeated)


def string_hashes(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of surroundings the hashes of its strings, and whether each string lies within one text."""
    gaps = np.cumsum(around == 255, 1, np.uint8)
    out, within = np.empty((len(around), REACH + 1), np.uint64), np.empty((len(around), REACH + 1), bool)
    hashed = np.zeros(len(around), np.uint64)
    for k in range(LENGTH):
        hashed = hashed * np.uint64(_BASE) + _CODES[around[:, k]]
    for k in range(REACH + 1):
        if k:
            hashed = (hashed - _CODES[around[:, k - 1]] * _power(LENGTH - 1)) * np.uint64(_BASE) + _CODES[around[:, k + LENGTH - 1]]
        out[:, k], within[:, k] = hashed, gaps[:, k + LENGTH - 1] == (gaps[:, k - 1] if k else 0)
    return out, within


def packed(ids: np.ndarray) -> bytes:
    """Ids as the smallest and the distances from it, in as few bytes each as the largest distance takes."""
    low = ids.min()
    above = (ids - low).view(np.uint64)
    return low.tobytes() + above.astype(np.min_scalar_type(above.max())).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`packed` wrote."""
    above = np.frombuffer(data, f"u{(len(data) - 8) // n}", offset=8)
    return (above.astype(np.uint64) + np.frombuffer(data, np.uint64, 1)).view(np.int64)


def split(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    """``values``, which belong to the entries of all ``parts`` one after another, by part."""
    return np.split(values, np.cumsum([len(p) for p in parts])[:-1])


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of a schema of ``bigint`` and ``binary`` columns."""
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(","))])
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def _blocks(docs: DataFrame, doc_id: str, text: str, keep: list[str] | None) -> DataFrame:
    """The documents in blocks (``block, bytes, docs``), landed as a table bucketed by block."""
    packed = docs.select(
        F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)]).alias("row"),
        F.coalesce(docs[doc_id].cast("bigint"), F.lit(int(LAST))).alias("id"),
        docs[text].alias("text"),
    )

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            total = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(total // BLOCK_BYTES)) + 1):
                if len(part):
                    own, out = batch.slice(part[0], len(part)), pa.BufferOutputStream()
                    with pa.ipc.new_stream(out, own.schema) as writer:
                        writer.write_batch(own)
                    size = int(total[part[-1]] - (total[part[0] - 1] if part[0] else 0))
                    yield pa.RecordBatch.from_pydict({"block": [number], "bytes": [size], "docs": [out.getvalue().to_pybytes()]})
                    number += 1

    return land_by(packed.mapInArrow(run, "block bigint, bytes bigint, docs binary"), "block", "document_blocks")


def _open(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all()


def cut_repeats(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: list[str] | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """``row, n_bytes, removed, kept``: every document without the passages an earlier one has.

    ``removed`` lists the removed runs of the text's UTF-8 bytes, ``kept`` is
    what remains of them. "Earlier" is by ``doc_id``, an integer; rows that
    share an id are one document here and take nothing from each other, and
    rows without an id come last. Strings are judged on the input, whether or
    not the earlier document loses them too. Null and empty texts stay empty.
    With ``whole_characters`` a character that a run covers in part stays, so
    that what is kept is valid UTF-8.
    ``row`` holds the kept columns (all by default).
    """
    row_type = docs.select(F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)]).alias("row")).schema["row"]
    blocks = _blocks(docs, doc_id, text, keep)
    shards = int((blocks.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES) + 1
    entry = "shard bigint, block bigint, around binary, left binary, right binary, ids binary"
    answer = "block bigint, shard bigint, answers binary"
    at_edge = "shard bigint, block bigint, strings binary, ids binary"
    known_edge = "block bigint, strings binary, ids binary"

    @returning_memory
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in ((b.as_py(), d) for batch in batches for b, d in zip(batch["block"], batch["docs"])):
            own = Findings(_open(data))
            rows = [
                (s, block, *(values[p].tobytes() for values in (own.around, own.left, own.right)), packed(own.first[p]))
                for s, p in own.shards(shards)
            ]
            if rows:
                yield _batch(entry, rows)

    def consult(group: pa.Table) -> pa.Table:
        family = Family()
        around, left, right = (
            [np.frombuffer(x, t) for x in group[c].to_pylist()] for c, t in (("around", np.uint64), ("left", "<u4"), ("right", "<u4"))
        )
        ids = [unpacked(data, len(own)) for data, own in zip(group["ids"].to_pylist(), around)]
        for hashes, own in zip(around, ids):
            family.add(hashes, own)
        together = np.concatenate(around)
        flags = (family.first(together) < np.concatenate(ids)).astype(np.uint8)
        _, distinct = np.unique(together, return_index=True)
        for flag, side in ((2, np.concatenate(left)), (4, np.concatenate(right))):
            known = np.sort(side[distinct])  # near lefts or near rights; those with several surroundings repeat
            flags[np.isin(side, known[1:][known[1:] == known[:-1]])] |= flag
        shard = group["shard"][0].as_py()
        out = [(block, shard, own.tobytes()) for block, own in zip(group["block"].to_pylist(), split(flags, around))]
        return pa.Table.from_batches([_batch(answer, out)])

    def informed(batch: pa.RecordBatch, i: int) -> Findings:
        own = Findings(_open(batch["docs"][i]))
        own.learn(shards, {a["shard"]: a["answers"] for a in batch["found"][i].as_py() or []})
        return own

    @returning_memory
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                strings, ids = informed(batch, i).smallest_at_edges()
                order = np.argsort(strings % np.uint64(shards), kind="stable")
                strings, ids = strings[order], ids[order]
                shard = (strings % np.uint64(shards)).astype(np.int64)
                cuts, block = np.flatnonzero(np.diff(shard)) + 1, batch["block"][i].as_py()
                rows = [
                    (int(k[0]), block, own.tobytes(), packed(of))
                    for k, own, of in zip(*(np.split(values, cuts) for values in (shard, strings, ids)))
                    if len(own)
                ]
                if rows:
                    yield _batch(at_edge, rows)

    def compare(group: pa.Table) -> pa.Table:
        strings = [np.frombuffer(x, np.uint64) for x in group["strings"].to_pylist()]
        ids = np.concatenate([unpacked(data, len(own)) for data, own in zip(group["ids"].to_pylist(), strings)])
        together = np.concatenate(strings)
        known, smallest = smallest_ids(together, ids)
        first = smallest[np.searchsorted(known, together)]
        out = []
        for block, own, low, again in zip(group["block"].to_pylist(), strings, split(first, strings), split(first < ids, strings)):
            if again.any():
                out.append((block, own[again].tobytes(), packed(low[again])))
        return pa.Table.from_batches([_batch(known_edge, out)])

    result = T.StructType([row_type, *T.StructType.fromDDL("n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary").fields])
    fields = to_arrow_schema(result)

    @returning_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, strings, ids = informed(batch, i), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for found in batch["repeated"][i].as_py() or []:
                    strings.append(np.frombuffer(found["strings"], np.uint64))
                    ids.append(unpacked(found["ids"], len(strings[-1])))
                runs, kept = own.texts.removed(own.covered(np.concatenate(strings), np.concatenate(ids))), []
                if whole_characters:
                    runs = [own.texts.narrowed(i, cuts) for i, cuts in enumerate(runs)]
                for start, size, cuts in zip(own.texts.starts, own.texts.sizes, runs):
                    stay = np.ones(size, bool)
                    for a, b in cuts:
                        stay[a:b] = False
                    kept.append(own.texts.data[start : start + size][stay].tobytes())
                spans = [[{"start": a, "end": b} for a, b in r.tolist()] for r in runs]
                rows = _open(batch["docs"][i]).column("row").combine_chunks()
                rows = rows if isinstance(rows, pa.Array) else pa.concat_arrays(rows.chunks)
                values = [rows, *(pa.array(v, f.type) for v, f in zip([own.texts.sizes, spans, kept], list(fields)[1:]))]
                yield pa.RecordBatch.from_arrays(values, names=fields.names)

    answers = blocks.select("block", "docs").mapInArrow(index, entry).groupBy("shard").applyInArrow(consult, answer)
    by_block = land(answers, "span-answers").groupBy("block").agg(F.collect_list(F.struct("shard", "answers")).alias("found"))
    known = blocks.select("block", "docs").join(by_block, "block", "left")
    repeated = known.mapInArrow(edges, at_edge).groupBy("shard").applyInArrow(compare, known_edge)
    by_edge = repeated.groupBy("block").agg(F.collect_list(F.struct("strings", "ids")).alias("repeated"))
    return known.join(by_edge, "block", "left").mapInArrow(cut, result)


def repeated_spans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed document: its size, how much of it repeats earlier documents, and a digest of the rest."""
    cut = cut_repeats(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "row.doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
