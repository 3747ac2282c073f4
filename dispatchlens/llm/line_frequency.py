"""Drop lines that a site repeats on a large share of its pages.

Menus, notices and licence lines recur all over one site, though not in the corpus as a
whole, so each line is measured against its own site: pages that contain the line, divided by
the pages of the site. Copies of a page count once, or a page copied often enough would make
its own lines look like boilerplate.

A closing brace or a heading like "References" recurs as well, but it belongs to the text. So a
line of fewer than ``LONG`` characters must name something and stand near the top or the end of
its page, where menus and notices are.

Only hashes of lines are shuffled, counted in part before they move. The lines found are few:
a site can have no more of them than its mean number of lines per page divided by the ratio.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.storage import stored


LONG = 20
#: So many lines from the top and from the end of a page.
EDGE = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _trimmed(line: Column) -> Column:
    """White space around a line doesn't matter, nor which kind stands inside it."""
    return F.trim(F.translate(line, "\t\r", "  "))


def _may_repeat(lines: Column) -> Callable[[Column, Column], Column]:
    """Whether a trimmed line, given with its place in ``lines``, can be boilerplate."""
    return lambda line, place: (F.char_length(line) >= LONG) | (
        ((place < EDGE) | (place >= F.size(lines) - EDGE)) & line.rlike(r"\p{L}{2}")
    )


def boilerplate_lines(
    docs: DataFrame, site: str = "source", max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Per site that has any: ``site`` and ``boilerplate``, the keys of its repeated lines.

    A line counts as repeated if it stands on more than ``max_ratio`` of the site's different
    pages, so the number it takes follows the size of the site, and on at least ``min_pages``:
    two pages with a line in common may as well be one page and its edited copy. Notices seldom
    stand on all pages of a site, so the ratio is half of what one on every tenth page has.
    Blank lines never count.
    """
    lines = F.transform(_lines(F.col("text")), _trimmed)
    filled = F.filter(lines, _may_repeat(lines))
    pages = (
        docs.where(F.col(site).isNotNull() & F.col("text").isNotNull())
        .select(
            F.col(site).alias("site"),
            F.xxhash64("text").alias("page"),
            F.array_distinct(F.transform(filled, lambda x: F.xxhash64(x))).alias("lines"),
        )
        .dropDuplicates(["site", "page"])
    )
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    seen = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").count()
    return (
        seen.where(F.col("count") >= min_pages)
        .join(totals, "site")
        .where(F.col("count") > max_ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Remove each site's repeated lines from ``text`` and add ``n_dropped_lines``.

    Other columns and all rows stay; a text of nothing but repeated lines becomes empty. Rows
    without a site or text are left as they are.
    """
    found = stored(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate-lines")
    found = found.withColumnsRenamed({"site": "__site", "boilerplate": "__boilerplate"})
    joined = docs.drop("n_dropped_lines").join(found, F.col(site) == F.col("__site"), "left")
    lines = _lines(F.col("text"))
    may_repeat = _may_repeat(lines)
    kept = F.filter(
        lines, lambda x, place: ~(F.array_contains("__boilerplate", F.xxhash64(_trimmed(x))) & may_repeat(_trimmed(x), place))
    )
    repeated = F.col("__boilerplate").isNotNull() & F.col("text").isNotNull()
    changed = F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n"))
    same = F.struct(F.col("text").alias("text"), F.lit(0).alias("n"))
    return (
        joined.withColumn("__new", F.when(repeated, changed).otherwise(same))
        .withColumn("text", F.col("__new.text"))
        .withColumn("n_dropped_lines", F.col("__new.n").cast("long"))
        .drop("__site", "__boilerplate", "__new")
    )
