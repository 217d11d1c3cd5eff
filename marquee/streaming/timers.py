"""Streaming jobs that wait for something: deleted posts that find their post, languages that fall silent.

Both keep a state per language or group of posts and set event-time timers, so
a result comes when the watermark shows that nothing can change it any more,
without waiting for another row. The state is checkpointed: a restarted query
reports each result once. Stamps are microseconds since the epoch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.functions.controls import parse_commands
from marquee.functions.posts import posts
from marquee.operators.buckets import micros
from marquee.plans.control import DEFAULT_SILENCE_SECONDS
from marquee.plans.feed import DEFAULT_KEEP_SECONDS, deletions_and_posts, lifetimes


def _rows(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    held = [c for c in chunks if len(c)]
    return pd.concat(held, ignore_index=True) if held else None


def _wake(state: GroupState, at: int) -> None:
    """Call again once the watermark has passed ``at``."""
    state.setTimeoutTimestamp(max(at // 1000, state.getCurrentWatermarkMs() + 1))


def post_lifetimes_stream(
    feed_stream: DataFrame, keep_seconds: int = DEFAULT_KEEP_SECONDS, delay: str = "10 minutes", groups: int = 1024
) -> DataFrame:
    """How long each deleted post had stood, reported once per id (see ``plans.feed.post_lifetimes``).

    A known post is reported as soon as the watermark has passed it and its
    notice; an unknown one when none can come any more. Posts are forgotten
    after ``keep``; of a reported id only the fact is remembered.

    Ids are dealt to ``groups`` by hash, and all ids of a group are settled in
    one call, as a call costs far more than an id. A restart needs the same
    number.
    """
    keep = keep_seconds * 1_000_000
    post, notice, told = range(3)

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [np.array(state.get, np.int64).reshape(3, -1).T] if state.exists else []
        held += [c[["post_id", "at_micros", "is_notice"]].astype("int64").to_numpy() for c in chunks]
        ids, at, kind = np.unique(np.concatenate(held), axis=0).T  # in order of id and stamp
        watermark = state.getCurrentWatermarkMs() * 1000
        reported = ids[kind == told]
        is_open = ~np.isin(ids, reported)
        posts, stamps = ids[is_open & (kind == post)], at[is_open & (kind == post)]
        named, first = np.unique(ids[is_open & (kind == notice)], return_index=True)
        deleted = at[is_open & (kind == notice)][first]

        of = np.searchsorted(named, posts)  # each post's notice, if it has one
        has_notice = np.isin(posts, named)
        near = has_notice.copy()
        near[has_notice] = np.abs(stamps[has_notice] - deleted[of[has_notice]]) <= keep
        found, first = np.unique(of[near], return_index=True)
        settled, known = deleted + keep, np.isin(np.arange(len(named)), found)
        posted = np.zeros(len(named), np.int64)
        posted[found] = stamps[near][first]
        settled[known] = np.maximum(deleted, posted)[known]
        done = settled < watermark

        stays = (near | (stamps + keep >= watermark)) & ~np.isin(posts, named[done])
        reported = np.concatenate([reported, named[done]])
        parts = [(posts[stays], stamps[stays], post), (named[~done], deleted[~done], notice), (reported, np.zeros_like(reported), told)]
        kinds = np.repeat([kind for *_, kind in parts], [len(ids) for ids, *_ in parts])
        if len(kinds):
            state.update((*[np.concatenate(column).tolist() for column in list(zip(*parts))[:2]], kinds.tolist()))
        else:
            state.remove()
        waits = np.concatenate([settled[~done], stamps[stays & ~has_notice] + keep])
        if len(waits):
            _wake(state, int(waits.min()))
        if done.any():
            found = pd.Series(posted[done], dtype="Int64").where(known[done])
            yield pd.DataFrame({"post_id": named[done], "deleted": deleted[done], "posted": found})

    events = deletions_and_posts(feed_stream.withWatermark("arrived_at", delay)).withColumn("at_micros", micros("arrived_at"))
    dealt = events.withColumn("group", F.pmod(F.xxhash64("post_id"), F.lit(groups)))
    found = dealt.groupBy("group").applyInPandasWithState(
        step,
        "post_id bigint, deleted bigint, posted bigint",
        "ids array<bigint>, stamps array<bigint>, kinds array<bigint>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return lifetimes(found)


def silent_languages_stream(
    feed_stream: DataFrame, control_stream: DataFrame, span_seconds: int = DEFAULT_SILENCE_SECONDS, delay: str = "10 minutes"
) -> DataFrame:
    """Silences of open languages, each reported once while it lasts (see ``plans.control.silent_languages``).

    Posts and commands of a language are put in order before they count, so
    those newer than the watermark wait in the state: of posts only the
    distinct stamps, which the clock's precision bounds.
    """
    span = span_seconds * 1_000_000

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        is_open, since, reported, seen, stamps, commands = state.get if state.exists else (False, None, False, 0, [], [])
        rows = _rows(chunks)
        stamps, commands = set(stamps), {tuple(commands[i : i + 4]) for i in range(0, len(commands), 4)}
        if rows is not None:
            rows = rows[rows.at_micros >= seen]
            is_post = rows.enabled.isna()
            stamps |= set(rows.at_micros[is_post].tolist())
            of = rows.loc[~is_post, ["at_micros", "seq", "pos", "enabled"]].astype("int64")
            commands |= set(of.itertuples(index=False, name=None))
        watermark = max(seen, state.getCurrentWatermarkMs() * 1000)
        ready = [(c[0], 0, *c[1:]) for c in commands if c[0] < watermark] + [(t, 1, 0, 0, 0) for t in stamps if t < watermark]
        silences = []

        def ended(at: int) -> None:
            if at - since >= span and not reported:
                silences.append(since)

        for at, is_post, _, _, enabled in sorted(ready):
            if is_open and (is_post or not enabled):
                ended(at)
                is_open, since, reported = bool(is_post), at, False
            elif not is_open and enabled:
                is_open, since, reported = True, at, False
        if is_open and not reported and since + span <= watermark:
            silences.append(since)
            reported = True
        stamps, commands = sorted(t for t in stamps if t >= watermark), sorted(c for c in commands if c[0] >= watermark)
        state.update((is_open, since, reported, watermark, stamps, [x for c in commands for x in c]))
        waits = [t + 1000 for t in (*stamps[:1], *[c[0] for c in commands[:1]])] + ([since + span - 1000] if is_open and not reported else [])
        if waits:
            _wake(state, min(waits))
        if silences:
            yield pd.DataFrame({"lang": [key[0]] * len(silences), "since": silences})

    p = posts(feed_stream, fields=("lang",)).select("seq", "arrived_at", "lang")
    commands = parse_commands(control_stream).select("seq", "arrived_at", "lang", F.col("pos").cast("int"), "enabled")
    events = p.unionByName(commands, allowMissingColumns=True).withWatermark("arrived_at", delay)
    found = events.withColumn("at_micros", micros("arrived_at")).groupBy("lang").applyInPandasWithState(
        step,
        "lang string, since bigint",
        "open boolean, since bigint, reported boolean, seen bigint, posts array<bigint>, commands array<bigint>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return found.select("lang", F.timestamp_micros("since").alias("silent_from"))
