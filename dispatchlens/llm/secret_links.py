"""Secrets in texts, weak candidates included where the other parts of a credential stand nearby.

Three patterns are reliable alone: a value assigned to a telling name, a cloud access id and a
long hexadecimal string. A user name, a short password or a mixed string of letters and digits
proves nothing by itself. A leaked credential has several parts, though: who (an identifier),
the secret, and where it opens something (an endpoint). So every part is an interval of its text,
widened by ``REACH`` and cut at the borders of its scope (lines without a blank one between them),
and weak parts count only if the intervals of complementary parts meet theirs:

* a secret needs an identifier, and an identifier a secret;
* an endpoint needs both.

A scope never leaves its text, so the intervals are joined where the text is, by binary search.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: How far apart, in characters, parts of one credential may stand.
REACH = 400
#: Kinds found alone, then those found only together, in the order of equal starts.
ALONE = ("assign", "access", "hex")
LINKED = ("identifier", "secret", "endpoint")

_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_IS = r"""["']?\x20*[:=]\x20*["']?"""
_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGN = re.compile(rf"(?:password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)", _FLAGS)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

_WHO = ("user", "login", "account", "client")
_IDENTIFIER = re.compile(rf"\b(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id){_IS}[A-Za-z0-9_.@-]{{3,}}", _FLAGS)
_NAMED_SECRET = re.compile(rf"\b(?:pass(?:phrase)?|pwd|pin|auth|credentials?|private_?key|signature){_IS}[^\s\"']{{4,}}", _FLAGS)
_MIXED = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,64}(?![A-Za-z0-9+/])")
_ENDPOINT = re.compile(rf"\b[a-z][a-z0-9+.-]{{1,15}}://[^\s\"'<>]+|\b(?:host(?:_?name)?|server|endpoint){_IS}[A-Za-z0-9.-]+(?::[0-9]+)?", _FLAGS)
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[str, int, int]


def _alone(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that count by themselves, and assigned values too short for that."""
    found: list[Span] = []
    short: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 8:
                found.append(("assign", *m.span()))
            else:
                short.append(("secret", *m.span()))
    found += (("access", *m.span()) for m in _ACCESS.finditer(text))
    found += (("hex", *m.span()) for m in _HEX.finditer(text))
    return found, short


def _near(starts: list[int], span: Span, scopes: list[int]) -> bool:
    """Whether a part begins in the span's scope, no further than ``REACH`` from it."""
    at = bisect_right(scopes, span[1])
    low = max(span[1] - REACH, scopes[at - 1] if at else 0)
    high = min(span[2] + REACH, scopes[at] if at < len(scopes) else span[2] + REACH)
    first = bisect_left(starts, low)
    return first < len(starts) and starts[first] < high


def _linked(text: str, alone: list[Span], short: list[Span]) -> list[Span]:
    """Weak parts whose complementary parts stand nearby."""
    who = [s for s in alone if s[0] == "access"]
    lower = text.lower()
    if any(name in lower for name in _WHO):
        who += (("identifier", *m.span()) for m in _IDENTIFIER.finditer(text))
    if not who:
        return []
    what = [s for s in alone if s[0] != "access"] + short
    what += (("secret", *m.span()) for pattern in (_NAMED_SECRET, _MIXED) for m in pattern.finditer(text))
    where = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    scopes = [m.end() for m in _BLANK_LINE.finditer(text)]
    ids, secrets = (sorted(start for _, start, _ in part) for part in (who, what))
    kept = [s for s in who if _near(secrets, s, scopes)] + [s for s in what if _near(ids, s, scopes)]
    kept += (s for s in where if _near(ids, s, scopes) and _near(secrets, s, scopes))
    # Nothing is reported twice: a part that lies over an earlier one of these, or over a sure one, goes.
    taken = sorted((start, end) for _, start, end in alone)
    out: list[Span] = []
    reached = 0
    for kind, start, end in sorted((s for s in kept if s[0] in LINKED), key=lambda s: (s[1], LINKED.index(s[0]))):
        k = bisect_left(taken, (end, 0))
        if start >= reached and not (k and taken[k - 1][1] > start):
            out.append((kind, start, end))
            reached = end
    return out


def secret_spans(text: str | None) -> list[Span]:
    """All spans of one text by start, then kind; places count characters, the end is exclusive."""
    if not text:
        return []
    alone, short = _alone(text)
    order = (*ALONE, *LINKED)
    return sorted([*alone, *_linked(text, alone, short)], key=lambda s: (s[1], order.index(s[0])))


_SPAN_TYPE = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


@F.arrow_udf(ArrayType(_SPAN_TYPE))
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    found = ([dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in texts)
    return pa.array(found, pa.list_(kind))


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: the spans of secrets in ``text``, as structs of ``kind``, ``start`` and ``end``.

    Every row is judged alone, over its whole text and in linear time: repeated rows get equal
    spans, NULL, empty and blank texts none. A column named like ``out`` is replaced; all others
    pass through. An empty table stays empty.
    """
    return docs.withColumn(out, _spans(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as one text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
