"""Benchmark decontamination: find test questions and answers inside documents.

Texts are compared as words: ASCII letters are lower-cased, and every run of
ASCII digits, letters and non-ASCII characters is a word. A *window* is ten
consecutive words of a test item; an item of fewer words is one window. A
document word is *hit* when it lies in any occurrence of a window.

One Aho-Corasick automaton holds a seed of five words at every fifth word of
the items: any ten-word window contains a whole seed. Each document text is
scanned once; a seed occurrence is extended word by word in both directions,
and it counts when the common run reaches a full window. Hits are mapped back
to character offsets of the original text.

The automaton's memory follows the length of the items it holds, so items are
taken in blocks of at most ``BLOCK_CHARS`` characters. Each block is one
further scan of the documents, with the findings so far carried along.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import map_texts, read_table

WINDOW = 10
BLOCK_CHARS = 2_000_000

# Byte by byte: A-Z become a-z, other ASCII characters that are no digit or letter become spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
_HITS = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_RESULT = f"n_words bigint, hits {_HITS}, items array<string>"


def fold(text: str | None) -> bytes:
    """The text's UTF-8 bytes with words lower-cased and everything else blanked; offsets are unchanged."""
    return (text or "").encode().translate(_FOLD)


def _automaton(items: list[tuple[str | None, list[bytes]]], window: int):
    """Aho-Corasick automaton over the items' seeds; each carries (item, word index, seed length) triples."""
    seeds: dict[bytes, list] = defaultdict(list)
    for k, (_, words) in enumerate(items):
        size = window // 2 if len(words) >= window else len(words)
        for at in range(0, len(words) - size + 1, size):
            seeds[b" " + b" ".join(words[at : at + size]) + b" "].append((k, at, size))
    machine = ahocorasick.Automaton()
    for seed, places in seeds.items():
        machine.add_word(seed.decode("latin-1"), places)
    if seeds:
        machine.make_automaton()
    return machine


def _extend(words: list[bytes], at: int, item: list[bytes], j: int, size: int) -> tuple[int, int]:
    """The longest run of equal words around ``words[at:at+size]``, which equals ``item[j:j+size]``."""
    first, end = at, at + size
    while first and first - at + j > 0 and words[first - 1] == item[first - at + j - 1]:
        first -= 1
    while end < len(words) and end - at + j < len(item) and words[end] == item[end - at + j]:
        end += 1
    return first, end


def _united(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


class _Scanner:
    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.items, self.window = items, window
        self.machine = _automaton(items, window)

    def scan(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        folded = fold(text)
        words = folded.split()
        if not words or not len(self.machine):
            return len(words), [], []
        line = b" " + b" ".join(words) + b" "
        blanks, reached, runs, found = None, {}, set(), set()
        for end, places in self.machine.iter(line.decode("latin-1")):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            last = int(np.searchsorted(blanks, end))  # words before this blank
            for k, j, size in places:
                at, item = last - size, self.items[k][1]
                if reached.get((k, at - j), 0) >= last:
                    continue  # this alignment was extended beyond here already
                first, stop = _extend(words, at, item, j, size)
                reached[k, at - j] = stop
                if stop - first >= min(self.window, len(item)):
                    runs.add((first, stop))
                    found.add(self.items[k][0])
        return len(words), self._spans(text, folded, runs) if runs else [], sorted(found - {None})

    @staticmethod
    def _spans(text: str, folded: bytes, runs: set[tuple[int, int]]) -> list[dict]:
        inside = np.concatenate([[False], np.frombuffer(folded, np.uint8) != 32, [False]])
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        raw = np.frombuffer(text.encode(), np.uint8)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters before each byte
        return [
            {"first_word": a, "end_word": b, "start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])}
            for a, b in _united(runs)
        ]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items with words, as (id as string, words), in blocks of bounded size."""
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text))
    for key, value in rows.toLocalIterator():
        if words := fold(value).split():
            if block and size + len(value) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((key, words))
            size += len(value)
    yield block


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``row, n_words, hits, items``: where test items occur in each document.

    ``row`` holds the kept columns of ``docs`` (all by default), ``hits`` the
    disjoint hit runs as word and character ranges of the original text,
    ``items`` the sorted ids (as strings) of the items with an occurring
    window. One row per input row: repeated rows are judged alike, a null or
    empty text has no words and no hits. Items without words match nothing;
    items without an id are hit like others, but ``items`` cannot name them;
    items that repeat an id count as one item. With no items at all, nothing
    is hit.
    """
    kept = docs.columns if keep is None else keep
    state = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("row"),
        docs[text].alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast(_HITS).alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    blocks = 0
    for block in _blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(shared=shared):
            scanner = _Scanner(shared.value, window)
            return lambda texts: list(zip(*map(scanner.scan, texts), strict=True)) or [[], [], []]

        if not blocks:
            state = map_texts(state, "text", ["row", "text"], scan, _RESULT).select("row.*", "n_words", "hits", "items")
        else:
            state = map_texts(state, "text", state.columns, scan, _RESULT).select(
                "row.row",
                "row.text",
                "n_words",
                _united_columns(F.concat("row.hits", "hits")).alias("hits"),
                F.array_sort(F.array_union("row.items", "items")).alias("items"),
            )
        blocks += 1
    return state.drop("text")


def _united_columns(hits: Column) -> Column:
    """Overlapping or touching hit runs of several blocks, joined."""

    def add(done: Column, hit: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["end_word"], hit["end_word"]).alias("end_word"),
            last["start"].alias("start"),
            F.greatest(last["end"], hit["end"]).alias("end"),
        )
        return F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end_word"] >= hit["first_word"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(done, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.array().cast(_HITS), add)


def benchmark_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, the words hit by benchmark windows, and a digest of the items that occur.

    ``items_sha256`` is the SHA-256 of the occurring items' ids, sorted as
    strings and joined by commas.
    """
    found = find_test_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end_word"] - h["first_word"])
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "hits",
    )
