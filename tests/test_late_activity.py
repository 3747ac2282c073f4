"""Late log files: one pass over all files equals re-running everything after each of them."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from dispatchlens.operators.late_activity import following_events


def test_followers_match_every_version_of_the_log():
    rng = random.Random(3)
    for _ in range(500):
        versions = [rng.randrange(5) for _ in range(rng.randrange(1, 9))]
        links = following_events(versions)
        for now in range(6):
            there = [k for k, v in enumerate(versions) if v <= now]
            want = sorted(zip(there, [*there[1:], None]))
            assert sorted((k, f) for k, f, since, until in links if since <= now and (until is None or now < until)) == want


def _time(text: str | None) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S") if len(text or "") == 19 else None
    except ValueError:
        return None


def _sessions(log: list[tuple]) -> list[tuple]:
    """Agent, station, login and end of every session, from rows of agent, time, action, station."""
    events = {(a, s, _time(t), x) for a, t, x, s in log if _time(t)}
    rank = {"login": 0, "logout": 1}
    ordered = sorted(events, key=lambda e: (e[0] or "", e[0] is None, e[1] or "", e[1] is None, e[2], rank.get(e[3], 2), e[3] or ""))
    found = []
    for (agent, station), own in groupby(ordered, key=lambda e: e[:2]):
        own = list(own)
        for (*_, start, action), (*_, after, following) in zip(own, [*own[1:], (None, None)]):
            end = after if following == "logout" else after - dt.timedelta(seconds=1) if following == "login" else dt.datetime.max
            if action == "login" and end > start and agent is not None:
                found.append((agent, station, start, end))
    return found
