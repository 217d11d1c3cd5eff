"""URL filter: domain and path rules first, a character language-model ratio for the rest.

Two smoothed variable-order Markov models of characters are trained, one on
accepted URLs and one on rejected ones. A URL's score is the difference of
the two log-likelihoods per character, and the threshold is calibrated on
labelled URLs that neither model has seen.

A model is a fixed-size table of hashed context and context-character counts
for each order, so its size does not follow the data; the counts cover all
labelled URLs and are summed by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

ORDERS = 6  # contexts of 0 to 5 characters
SLOTS = 1 << 16
BACKOFF = 4.0  # weight of the next shorter context, in observations
HELD_BACK = 5  # one labelled URL in so many calibrates the threshold
STEPS, WIDEST = 2000, 8.0  # the threshold's grid

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct<verdict, rule>`` of the longest rule that fits, else null.

    A rule ``domain/path`` fits the domain and all its subdomains where the
    URL's path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fit = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, rule: string>")


def _slots(urls: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character: context slots and context-character slots (orders x characters), and its URL's index.

    A URL is its UTF-8 bytes and an end mark, after as many start marks as the
    longest context needs.
    """
    texts = [(u or "").encode() for u in urls]
    pad = ORDERS - 1
    codes = np.frombuffer(b"".join(b"\xfe" * pad + t + b"\xff" for t in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    of = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(of)) + (of + 1) * pad
    context, contexts, pairs = np.zeros(len(at), np.uint64), [], []
    for order in range(ORDERS):
        if order:
            context = (context * np.uint64(257) + codes[at - order] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        pair = (context ^ (codes[at] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xFF51AFD7ED558CCD)
        contexts.append((context >> np.uint64(40)) % np.uint64(SLOTS))
        pairs.append((pair >> np.uint64(40)) % np.uint64(SLOTS))
    return np.array(contexts, np.int64), np.array(pairs, np.int64), of


def _log_likelihood(table: np.ndarray, slots: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Mean log probability per character of ``n`` URLs; ``table`` is orders x (contexts, pairs) x slots."""
    contexts, pairs, of = slots
    p = np.full(contexts.shape[1], 1 / 257)
    for order in range(ORDERS):
        p = (table[order, 1, pairs[order]] + BACKOFF * p) / (table[order, 0, contexts[order]] + BACKOFF)
    return np.bincount(of, np.log(np.minimum(p, 1)), n) / np.bincount(of, minlength=n)


class UrlModel:
    """Counts of accepted and rejected URLs, and the calibrated threshold of the score."""

    def __init__(self, tables: np.ndarray, threshold: float = 0.0):
        self.tables, self.threshold = tables, threshold

    def scores(self, urls: Sequence[str | None]) -> np.ndarray:
        """Accepted minus rejected log-likelihood per character."""
        slots = _slots(urls)
        rejected, accepted = (_log_likelihood(t, slots, len(urls)) for t in self.tables)
        return accepted - rejected


def _held_back(url: str | None) -> bool:
    return zlib.crc32((url or "").encode()) % HELD_BACK == 0


def fit(labelled: DataFrame) -> UrlModel:
    """Train and calibrate on ``url string, accepted boolean``; rows without a label are ignored.

    The threshold is the one that best separates the held-back URLs, both
    classes weighing alike. If either class has no examples, every URL is
    accepted.
    """
    known = labelled.where("accepted is not null").select("url", "accepted")
    shape = (2, ORDERS, 2, SLOTS)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(shape)
        for part in parts:
            for accepted, own in part[~part.url.map(_held_back).astype(bool)].groupby("accepted"):
                contexts, pairs, _ = _slots(own.url.tolist())
                for order in range(ORDERS):
                    counts[int(accepted), order, 0] += np.bincount(contexts[order], minlength=SLOTS)
                    counts[int(accepted), order, 1] += np.bincount(pairs[order], minlength=SLOTS)
        slot = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slot, "n": counts.ravel()[slot].astype(np.int64)})

    summed = known.mapInPandas(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    tables = np.zeros(shape, np.float32)
    tables.ravel()[summed.slot.to_numpy(np.int64)] = summed.n.to_numpy(np.float32)
    model = UrlModel(tables)
    shared = known.sparkSession.sparkContext.broadcast(tables)

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = part[part.url.map(_held_back).astype(bool)]
            if len(own):
                step = np.clip(np.ceil(UrlModel(shared.value).scores(own.url.tolist()) / WIDEST * STEPS), -STEPS, STEPS)
                yield own[["accepted"]].assign(step=step.astype(np.int64))

    steps = known.mapInPandas(score, "accepted boolean, step bigint").groupBy("accepted", "step").count().toPandas()
    seen = np.zeros((2, 2 * STEPS + 2))  # labelled URLs by class and step
    np.add.at(seen, (steps.accepted.to_numpy(int), steps.step.to_numpy(int) + STEPS), steps["count"].to_numpy())
    if not tables[0].any() or not tables[1].any():
        model.threshold = -np.inf
    elif seen.sum(1).all():
        share = np.cumsum(seen / seen.sum(1, keepdims=True), 1)  # of each class, at or below each step
        gain = share[0] - share[1]
        best = np.flatnonzero(gain >= gain.max() - 1e-12)
        model.threshold = float((best[len(best) // 2] - STEPS) * WIDEST / STEPS)
    return model


def judge(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``host, path, rule, verdict, score`` beside the columns ``page_id, url``.

    The longest fitting rule decides. URLs that no rule fits are allowed when
    their score exceeds the threshold of the models trained on the URLs that
    rules decide. A null URL counts as an empty one; repeated rows are judged
    alike.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    ruled = urls.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "matched", matching_rule(F.col("host"), F.col("path"), rules)
    )
    model = fit(ruled.select("url", (F.col("matched.verdict") == "allow").alias("accepted")))
    shared = urls.sparkSession.sparkContext.broadcast((model.tables, model.threshold))

    @F.pandas_udf("double")
    def score(url: pd.Series) -> pd.Series:
        return pd.Series(UrlModel(*shared.value).scores(url.tolist()) if len(url) else [], dtype="float64")

    by_model = F.when(F.col("score") > model.threshold, "allow").otherwise("block")
    return ruled.withColumn("score", score("url")).select(
        "page_id",
        "host",
        "path",
        F.col("matched.rule").alias("rule"),
        F.coalesce("matched.verdict", by_model).alias("verdict"),
        "score",
    )


def judged_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the landed pages' URLs to keep."""
    return judge(read_table(spark, base_dir, "pages"))
