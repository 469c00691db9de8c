"""Extracts the main text of web pages using each host's most common content containers.

A single page can be misleading, for example when its comments outweigh a short article. So each
page votes for the generalised tag-and-class path of its best container, Spark aggregates the votes
per host, and a second pass extracts the text using the top-ranked paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import materialize, unwrap_rows, wrap_rows
from fleetgauge.llm.page_outline import Page
from fleetgauge.llm.urls import extract_host


def _parse_page(source: pa.Scalar) -> Page:
    return Page((source.as_py() or b"").decode(errors="replace"))


def _find_best_paths(sources: pa.Array) -> pa.Array:
    containers = (_parse_page(source).best() for source in sources)
    return pa.array(
        (container and container.path for container in containers), pa.string()
    )


def _extract_texts(sources: pa.Array, winners: pa.Array) -> pa.Array:
    def extract(page: Page, paths: list[str] | None) -> tuple[str, str | None]:
        fallback_paths = [best.path] if (best := page.best()) else []
        candidates = (
            (page.text_at(path), path) for path in [*(paths or ()), *fallback_paths]
        )
        return next(((text, path) for text, path in candidates if text), ("", None))

    results = map(extract, map(_parse_page, sources), winners.to_pylist())
    return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))


def select_host_paths(
    pages: DataFrame, templates: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return the top ``paths`` per ``host``, ordered by descending vote count and then by path.

    Selects up to ``templates`` paths per host. Each needs at least two votes and at least
    ``min_share`` of the top path's vote count.
    """
    best_path = F.arrow_udf(_find_best_paths, "string").asNondeterministic()(
        F.col("html").cast("binary")
    )
    page_paths = pages.select(
        extract_host(F.col("url")).alias("host"), best_path.alias("path")
    ).dropna()
    path_counts = page_paths.groupBy("host", "path").count().filter(F.col("count") > 1)
    rank_window = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    ranked = path_counts.withColumn("rank", F.row_number().over(rank_window))
    ranked = ranked.filter(F.col("rank") <= templates)
    top_paths = F.sort_array(F.collect_list(F.struct("rank", "count", "path"))).alias(
        "leaders"
    )
    selected = F.filter(
        "leaders", lambda x: x["count"] >= min_share * F.col("leaders")[0]["count"]
    )
    return (
        ranked.groupBy("host")
        .agg(top_paths)
        .select("host", selected["path"].alias("paths"))
    )


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add the article ``text`` and its container ``path`` to ``pages`` (``url``, ``html``).

    Each page uses the first of its host's top paths that yields text, falling back to its own best
    container. ``winners`` may be the output of :func:`select_host_paths` from an earlier crawl.
    Boilerplate such as menus, adverts, forms and comments is removed even inside the container.
    Blocks are joined by newlines, with HTML entities decoded and whitespace collapsed.

    A null or empty page, or one without prose, produces an empty text and a null path. A page
    without a usable URL does not vote and uses its own best container. Pages are never truncated,
    duplicate rows vote separately, and other columns are preserved. Empty input produces no rows.
    """
    # Spark broadcasts the materialized table if it is small, or else splits skewed host partitions.
    winners = materialize(
        select_host_paths(pages) if winners is None else winners, "host-paths"
    )
    joined = wrap_rows(pages, host=extract_host(F.col("url"))).join(
        winners, "host", "left"
    )
    extract_udf = F.arrow_udf(
        _extract_texts, "text string, path string"
    ).asNondeterministic()
    extracted = joined.withColumn(
        "found", extract_udf(F.col("row.html").cast("binary"), "paths")
    )
    return unwrap_rows(extracted, text=F.col("found.text"), path=F.col("found.path"))
