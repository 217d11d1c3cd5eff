"""Toxicity scores from a weighted finite-state grammar of clauses.

A lexicon turns the words of a clause into symbols: insult, threat, target,
negation, reported speech, or other. Small transducers read the symbols, each
following one thing: is a negation in force, is speech reported, has a target
been named, is a threat open. They are composed into one machine, which marks
every insult and every threat at a target with the context it stands in. So
"you idiot", "not an idiot" and "he said I was an idiot" are different
matches.

The grammar's weights are learned from labelled documents: the insult stems
with their log-odds (beside a few seed words), and by logistic regression how
much a match counts in each context. Texts are scored whole.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.lineage import land
from marquee.llm.tables import map_texts, read_table

SAMPLE_PER_CLASS = 20_000  # labelled documents learned from, at most, of each class
LEAST_DOCUMENTS = 8  # toxic documents a stem must occur in; one in 100 where that is more
LEAST_LOG_ODDS = 2.5
STEM_LENGTHS = range(3, 13)
THRESHOLD = 0.3

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your yours youre u they them he she du dich dir dein deine ihr euch sie tu te toi vous ton ta tú ti usted vosotros"
NEGATIONS = "not no never isn aren wasn don didn cannot kein keine nicht nie niemals pas jamais aucun nunca jamás ningún"
REPORTS = "said says saying called calls told wrote quoted claims sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió"
THREATS = "kill hurt destroy murder strangle töten umbringen verprügeln tuer frapper étrangler matar golpear estrangular"
INSULTS = "idiot moron stupid scum loser pathetic worthless dumm dummkopf abschaum crétin imbécile débile estúpido imbécil"

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.,;:!?\n\"«»„“”()]+")

Machine = tuple[int, Callable[[int, str], tuple[int, str]]]  # number of states, step(state, symbol) -> state, mark


def _negation(state: int, symbol: str) -> tuple[int, str]:
    """A negation holds for the three words after it."""
    return (3 if symbol == "N" else max(0, state - 1)), "negated" if state else ""


def _report(state: int, symbol: str) -> tuple[int, str]:
    """Reported speech holds to the end of the clause."""
    return int(state or symbol == "R"), "reported" if state else ""


def _target(state: int, symbol: str) -> tuple[int, str]:
    """A target stays named to the end of the clause."""
    return int(state or symbol == "T"), "aimed" if state else ""


def _threat(state: int, symbol: str) -> tuple[int, str]:
    """A threat is open until a target follows it."""
    return int(symbol == "H" or (state and symbol != "T")), "threat" if state and symbol == "T" else ""


def compose(machines: Sequence[Machine]) -> dict[tuple[tuple, str], tuple[tuple, frozenset]]:
    """The machines run side by side as one: (states, symbol) -> (next states, marks)."""
    table = {}
    for states in product(*[range(n) for n, _ in machines]):
        for symbol in "ITNRHO":
            steps = [step(state, symbol) for (_, step), state in zip(machines, states)]
            table[states, symbol] = tuple(s for s, _ in steps), frozenset(m for _, m in steps if m)
    return table


GRAMMAR = compose([(4, _negation), (2, _report), (2, _target), (2, _threat)])
CONTEXTS = ("plain", "aimed", "negated", "reported", "threat")


class Grammar:
    """Marks insults and threats in texts. ``stems`` maps word beginnings to weights; whole words end in ``$``."""

    def __init__(self, stems: dict[str, float]):
        self.stems = {f"{w}$": LEAST_LOG_ODDS for w in INSULTS.split()} | stems
        self.starts = {s.rstrip("$")[:3] for s in self.stems} | {w[:3] for w in THREATS.split()}
        self.lengths = sorted({len(s) for s in self.stems if s[-1] != "$"})
        classes = {"T": TARGETS, "N": NEGATIONS, "R": REPORTS, "H": THREATS}
        self.symbols = {w: symbol for symbol, words in classes.items() for w in words.split()}

    def weight(self, word: str) -> float:
        """The largest weight among the word's stems, else 0."""
        return max(self.stems.get(f"{word}$", 0.0), *(self.stems.get(word[:n], 0.0) for n in self.lengths), 0.0)

    def features(self, text: str | None) -> list[float]:
        """How much weight matches in each of ``CONTEXTS``, on a logarithmic scale."""
        text, found = (text or "").lower(), defaultdict(float)
        starts = self.starts
        if any(w[:3] in starts for w in _WORD.findall(text)):
            for clause in _CLAUSE.split(text):
                words = _WORD.findall(clause)
                if any(w[:3] in starts for w in words):
                    self._clause(words, found)
        return [float(np.log1p(found[c])) for c in CONTEXTS]

    def _clause(self, words: list[str], found: dict[str, float]) -> None:
        states = (0, 0, 0, 0)
        for word in words:
            weight = self.weight(word)
            symbol = "I" if weight else self.symbols.get(word, "O")
            states, marks = GRAMMAR[states, symbol]
            if weight:
                found[next((c for c in ("negated", "reported", "aimed") if c in marks), "plain")] += weight
            elif "threat" in marks and not marks & {"negated", "reported"}:
                found["threat"] += 1.0


def _beginnings(text: str | None) -> set[str]:
    """The distinct words of a text, marked as whole, and their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in STEM_LENGTHS if n < len(w)} | {f"{w}$" for w in words if len(w) >= 3}


def _documents_with(texts: DataFrame, among: set[str] | None) -> DataFrame:
    """``stem, n``: in how many of the texts each word beginning occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(among)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        only, counts = shared.value, Counter()
        for part in parts:
            for text in part.text:
                stems = _beginnings(text)
                counts.update(stems if only is None else stems & only)
        yield pd.DataFrame({"stem": list(counts), "n": list(counts.values())}).astype({"stem": object, "n": "int64"})

    return texts.select("text").mapInPandas(count, "stem string, n bigint").groupBy("stem").agg(F.sum("n").alias("n"))


def _marks(text: str | None) -> tuple[int, int]:
    """The smallest and the largest hash among the text's runs of three words: copies nearly always share one of them."""
    words = (text or "").lower().split()
    hashes = [crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))]
    return min(hashes), max(hashes)


def without_copies(labelled: DataFrame) -> DataFrame:
    """``text, toxic`` with one text of each group of copies, whose words would otherwise look telling."""

    def make():
        return lambda texts: list(zip(*map(_marks, texts))) or [[], []]

    marked = map_texts(labelled, "text", ["text", "toxic"], make, "low bigint, high bigint")
    return marked.dropDuplicates(["low"]).dropDuplicates(["high"]).select("row.*")


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Insult stems and their log-odds from ``text, toxic``: word beginnings that mark toxic documents.

    Of two beginnings of one word the longer is kept where it is clearly
    purer or marks as many documents, else the shorter.
    """
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    least = max(LEAST_DOCUMENTS, toxic // 100)
    often = _documents_with(labelled.where("toxic = 1"), None).where(F.col("n") >= least)
    among = {r.stem: r.n for r in often.collect()}  # few, as each is in one toxic document of 100
    rare = {r.stem: r.n for r in _documents_with(labelled.where("toxic = 0"), set(among)).collect()}
    odds = {s: float(np.log((n + 0.1) / toxic) - np.log((rare.get(s, 0) + 1.0) / clean)) for s, n in among.items()}
    telling = {s: v for s, v in odds.items() if v >= LEAST_LOG_ODDS}
    dropped = set()
    for longer in telling:
        word = longer.rstrip("$")
        for shorter in (word[:n] for n in range(3, len(word) + (longer[-1] == "$"))):
            if shorter in telling:
                purer = telling[longer] > telling[shorter] + 1
                dropped.add(shorter if purer or among[longer] >= 0.98 * among[shorter] else longer)
    return {s: v for s, v in telling.items() if s not in dropped}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge * len(x) / 100] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-6 * np.eye(len(w)), gradient)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


class ToxicityModel:
    """A grammar with the weight of a match in each context."""

    def __init__(self, stems: dict[str, float], weights: Iterable[float]):
        self.grammar, self.weights = Grammar(stems), list(weights)

    def score(self, text: str | None) -> float:
        """Estimated probability that the text is toxic."""
        z = self.weights[-1] + sum(w * x for w, x in zip(self.weights, self.grammar.features(text)))
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, z)))))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    At most ``SAMPLE_PER_CLASS`` labels of each class are used, chosen by a
    hash of the id; null labels are ignored. Without examples of both classes
    only the seed words score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    of = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    chosen = F.broadcast(of[0].unionByName(of[1]))  # two ids lists of bounded length
    labelled = land(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-sample")
    stems = learn_stems(land(without_copies(labelled), "toxicity-stems"))
    if not stems:
        return ToxicityModel({}, [1.0, 1.5, 0.2, 0.2, 2.4, -2.4])

    def make():
        grammar = Grammar(stems)
        return lambda texts: [[grammar.features(t) for t in texts]]

    rows = map_texts(labelled, "text", ["toxic"], make, "x array<double>").select("row.toxic", "x").toPandas()
    weights = fit_logistic(np.array(rows.x.tolist()), rows.toxic.to_numpy(float))
    # A class of which only a sample was learned from is as much more frequent than it looked.
    left_out = {r.toxic: max(1.0, r["count"] / SAMPLE_PER_CLASS) for r in known.groupBy("toxic").count().collect()}
    weights[-1] += np.log(left_out[1] / left_out[0])
    return ToxicityModel(stems, weights)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row, score``: the kept columns of every row and its score; null and empty texts score as texts without matches."""
    shared = docs.sparkSession.sparkContext.broadcast((model.grammar.stems, model.weights))

    def make():
        own = ToxicityModel(*shared.value)
        return lambda texts: [[own.score(t) for t in texts]]

    return map_texts(docs, text, keep, make, "score double")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: a quarter, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def scored_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every landed document, learned from the labels of the documents that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit(docs, labels.where(~held_out()))
    return score_documents(docs, model, keep=["doc_id"]).select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
