"""Byte-level BPE as a reduction over a tree: halves are encoded apart and joined at their border.

A text's ids are the ids of its two halves, put right around the cut. The join
re-encodes a window there and widens it until nothing outside can change:

* The split pattern scans from left to right and never looks back, and some
  borders hold wherever the scan started, such as one between a letter and a
  space. Ids beyond such a border stay as they are.
* Inside one long match there is no such border. There a row of tokens is the
  encoding of its bytes exactly when every two neighbours are the encoding of
  theirs, so ids stay once the window's outer tokens fit their neighbours.

Joining is associative and the empty text is its neutral element, so any tree
gives the ids of one pass over the text. Decoding concatenates up such a tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, takewhile

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.files import open_file
from marquee.llm.tables import map_texts, read_table

#: What is encoded by itself: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048  # characters, and ids, up to which a text is not halved
WINDOW = 16  # characters on each side of a cut that a join looks at first

_LETTER = "A-Za-zЀ-џぁ-ゖァ-ヺ一-龥가-힣"
#: Borders that the pattern keeps from any start: after a letter, digit or sign comes white space, and so on.
_BORDER = re.compile(
    rf"(?<=[^\s\x1c-\x1f])(?=[ \n])|(?<=[{_LETTER}0-9])(?=[.,。、，])|(?<=[{_LETTER}])(?=[0-9])|(?<=[0-9])(?=[{_LETTER}])"
)
#: Stretches that lie within one match, but for MARGIN characters at their ends.
_ONE_MATCH = re.compile(rf"[{_LETTER}]+|[0-9]+| +|[-=_*.#~]+")
MARGIN = 4


class BytePairs:
    """Encodes texts to ids and back by a file of ranks (a base64 token and its id on each line)."""

    def __init__(self, ranks: str, pattern: str = PATTERN):
        with open_file(ranks) as f:
            lines = f.read().splitlines()
        known = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=known, special_tokens={})
        self.tokens = {i: token for token, i in known.items()}
        self.longest = max(map(len, known))

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self.library.encode_ordinary(text)
        cut = len(text) // 2
        return self.join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text`` from those of its parts before and after ``cut``."""
        width = WINDOW
        while True:
            first, last = max(0, cut - width), min(len(text), cut + width)
            borders = [m.start() for m in _BORDER.finditer(text, max(0, first - 1), min(len(text), last + 1))]
            start = max((b for b in borders if b <= cut), default=0 if first == 0 else None)
            end = min((b for b in borders if b >= cut), default=len(text) if last == len(text) else None)
            if start is not None and end is not None:
                kept = len(left) - self._within(reversed(left), text[start:cut])
                gone = self._within(right, text[cut:end])
                return left[:kept] + self.library.encode_ordinary(text[start:end]) + right[gone:]
            if 0 < first and last < len(text) and width > self.longest and _ONE_MATCH.fullmatch(text, first, last):
                joined = self._join_within_match(text[first + MARGIN : cut], text[cut : last - MARGIN], left, right)
                if joined is not None:
                    return joined
            width *= 2

    def _join_within_match(self, before: str, after: str, left: list[int], right: list[int]) -> list[int] | None:
        """Join inside one match by the tokens that lie in ``before`` and ``after``; None if these are too few."""
        kept, gone = len(left) - self._within(reversed(left), before), self._within(right, after)
        ids = self.library._encode_single_piece(self.decode(left[kept:] + right[:gone]))
        if self._fit(left[kept - 1], ids[0]) and self._fit(ids[-1], right[gone]):
            return left[:kept] + ids + right[gone:]
        return None

    def _within(self, ids: Iterable[int], text: str) -> int:
        """How many of ``ids`` fit into ``text``, from the first on."""
        ends = accumulate(len(self.tokens[i]) for i in ids)
        size = len(text.encode())
        return sum(1 for _ in takewhile(lambda end: end <= size, ends))

    def _fit(self, one: int, other: int) -> bool:
        return self.library._encode_single_piece(self.tokens[one] + self.tokens[other]) == [one, other]

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self.tokens.__getitem__, ids))
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


_KNOWN: dict[str, BytePairs] = {}


def byte_pairs(ranks: str) -> BytePairs:
    """The encoder of a file of ranks, read once in each process."""
    if ranks not in _KNOWN:
        _KNOWN[ranks] = BytePairs(ranks)
    return _KNOWN[ranks]


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The ids of every text: ``row`` (the kept columns) and ``ids``, little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Rows are encoded one by one, so repeated
    rows and ids are kept, and an empty table gives an empty one.
    """

    def make():
        encoder = byte_pairs(ranks)
        return lambda texts: [[np.array(encoder.encode(t or ""), "<u4").tobytes() for t in texts]]

    return map_texts(docs, text, keep, make, "ids binary")


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """The bytes that ids stand for: ``row`` (all columns of ``encoded``) and ``decoded``, empty where ids are null."""

    def make():
        encoder = byte_pairs(ranks)
        return lambda rows: [[encoder.decode(np.frombuffer(r or b"", "<u4").tolist()) for r in rows]]

    return map_texts(encoded, ids, None, make, "decoded binary")


def byte_pairs_job(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode the landed documents, decode the ids again and report digests of both.

    ``ranks`` is a file of ranks; by default ``byte_bpe_multi_50k.tiktoken`` of
    the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, base_dir, "documents"), ranks, keep=["doc_id"])
    return decode_ids(encoded, ranks).select(
        "row.row.doc_id",
        (F.octet_length("row.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("row.ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
