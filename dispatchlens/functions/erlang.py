"""Erlang C staffing search, a small vectorised helper for per-bucket load rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

RESULT_TYPE = StructType(
    [StructField("agents_required", LongType()), StructField("service_level", DoubleType())]
)


def erlang_c_staff(offered: float, handle_seconds: float, answer_seconds: float, target: float) -> tuple[int, float]:
    """Smallest whole number of agents N > ``offered`` whose Erlang C service level --
    the share of calls answered within ``answer_seconds`` -- reaches ``target``.

    Uses the Erlang B recursion B(n) = A B(n-1) / (n + A B(n-1)), which equals the closed
    form of the waiting probability without factorials:
    C(N) = N B(N) / (N - A (1 - B(N))), service level = 1 - C(N) exp(-(N - A) T / h).
    """
    if target >= 1:
        raise ValueError("no number of agents answers every call in time")
    a = float(offered)
    # Far below the load nearly every call is blocked, and the recursion forgets where it
    # began within some twenty times the square root of the load.
    n = max(0, math.floor(a - 20 * math.sqrt(a) - 20))
    b = 1.0 - n / a if n else 1.0
    while True:
        n += 1
        b = a * b / (n + a * b)
        if n <= a:
            continue
        c = n * b / (n - a * (1.0 - b))
        level = 1.0 - c * math.exp(-(n - a) * answer_seconds / handle_seconds)
        if level >= target:
            return n, level


@F.pandas_udf(RESULT_TYPE)
def erlang_c_search(offered: pd.Series, handle: pd.Series, answer: pd.Series, target: pd.Series) -> pd.DataFrame:
    agents: list[int | None] = []
    levels: list[float | None] = []
    for a, h, t, g in zip(offered, handle, answer, target):
        if a is None or h is None or pd.isna(a) or pd.isna(h) or h <= 0 or a < 0:
            agents.append(None)
            levels.append(None)
            continue
        n, level = erlang_c_staff(a, h, t, g)
        agents.append(n)
        levels.append(level)
    return pd.DataFrame(
        {"agents_required": pd.array(agents, dtype="Int64"), "service_level": pd.array(levels, dtype="Float64")}
    )
