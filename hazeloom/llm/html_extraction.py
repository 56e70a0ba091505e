"""Extract the main text of web pages using per-host wrapper induction (Crescenzi et al., 2001).

A wrapper is a nested union-free expression. It is stored as a table with one row per DOM path in the host's
template, holding the expression for that path's direct children. Paths are therefore aligned independently,
so large hosts do not produce oversized groups. A path whose text varies across pages is a data slot; text
that never varies is part of the template.
"""

from __future__ import annotations

import functools
import json
from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    Columns,
    annotate,
    column,
    map_slices,
    materialize_and_clean_shuffle,
)
from hazeloom.llm.html_tokens import CONTAINERS, HEADINGS, TEXT, Element, parse_page
from hazeloom.llm.union_free import Expression, align, fold, from_written, written
from hazeloom.operators.ranking import top_per_key
from hazeloom.operators.skew import salted_join

WRAPPERS_SCHEMA = (
    "host string, path string, expression string, pages long, uses long, chars long, link_chars long, "
    "least_text long, greatest_text long"
)
# Any text shared by this many pages is template text. Fewer pages could be duplicates of one article.
MIN_SUPPORT_PAGES = 8
MAX_NOTICE_CHARS = 200
MENU_LINK_DENSITY = 0.7


class PathStats(NamedTuple):
    """Statistics for one template path across the pages that contain it. Text is tracked by its min and max hash."""

    expression: Expression
    pages: int
    uses: int
    chars: int
    link_chars: int
    least_text: int
    greatest_text: int

    @property
    def varies(self) -> bool:
        return self.least_text != self.greatest_text

    def aligned_with(self, other: PathStats) -> PathStats:
        return PathStats(
            (
                self.expression
                if self.expression == other.expression
                else align(self.expression, other.expression)
            ),
            self.pages + other.pages,
            self.uses + other.uses,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            min(self.least_text, other.least_text),
            max(self.greatest_text, other.greatest_text),
        )


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Align each host's pages and return wrappers with ``WRAPPERS_SCHEMA``. Pages without a host are ignored.

    Identical expressions are merged before the shuffle. The rest are aligned sequentially in sorted order,
    so the result does not depend on the partitioning.
    """

    def compute_partial_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            stats_by_key: dict[tuple[str, str, Expression], PathStats] = {}
            for host, markup in zip(*batch.to_pydict().values()):
                for path, elements in _group_by_path(parse_page(markup)).items():
                    stats = _compute_path_stats(elements)
                    key = (host, path, stats.expression)
                    stats_by_key[key] = (
                        stats_by_key[key].aligned_with(stats)
                        if key in stats_by_key
                        else stats
                    )
            yield _path_stats_to_columns(
                [(key[:2], stats) for key, stats in stats_by_key.items()]
            )

    def merge_partial_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer = []
        for key, group in groupby(rows, itemgetter(0, 1)):
            buffer.append(
                (
                    key,
                    functools.reduce(
                        PathStats.aligned_with,
                        (_parse_path_stats(*row[2:]) for row in group),
                    ),
                )
            )
            if len(buffer) == 10_000:
                yield _path_stats_to_columns(buffer)
                buffer = []
        if buffer:
            yield _path_stats_to_columns(buffer)

    with_host_df = pages_df.select(_host().alias("host"), "html").where(
        F.col("host").isNotNull()
    )
    partial_stats_df = (
        map_slices(with_host_df, compute_partial_stats, WRAPPERS_SCHEMA)
        .groupBy("host", "path", "expression")
        .agg(
            *map(F.sum, ("pages", "uses", "chars", "link_chars")),
            F.min("least_text"),
            F.max("greatest_text"),
        )
    )
    partitioned_df = partial_stats_df.toDF(
        "host", "path", *PathStats._fields
    ).repartition("host", "path")
    return materialize_and_clean_shuffle(
        map_slices(
            partitioned_df.sortWithinPartitions("host", "path", "expression"),
            merge_partial_stats,
            WRAPPERS_SCHEMA,
        )
    )


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
    max_places: int = 1_000,
    broadcast_bytes: int = 1 << 25,
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in document order and with whitespace collapsed.

    If ``wrappers_df`` is omitted, wrappers are inferred from ``pages_df``. Each page is joined with its host's
    ``max_places`` most common paths, and a second join looks up any others it uses, so this limit does not affect
    the output. The common paths are broadcast if they fit in ``broadcast_bytes``; otherwise a salted join is used.
    Paths missing from the wrappers (e.g. for an unknown host) fall back to statistics from the page itself.

    Null, empty or text-free markup yields an empty string. Duplicate rows are preserved, and empty input gives
    empty output. Only ``passthrough_cols`` are retained from the input, excluding any column named ``text``.
    """
    wrappers_df = infer_wrappers(pages_df) if wrappers_df is None else wrappers_df
    ranked_by_host = top_per_key(
        wrappers_df, ["host"], [F.desc("pages"), "path"], max_places + 1
    ).groupBy("host")
    is_common = F.col("place") <= max_places
    common_paths_df = materialize_and_clean_shuffle(
        ranked_by_host.agg(
            _serialize_wrapper(is_common).alias("common"),
            F.bool_or(~is_common).alias("has_rare"),
        )
    )
    common_bytes, has_rare = common_paths_df.agg(
        F.sum(F.octet_length("common")), F.bool_or("has_rare")
    ).first()
    retained_cols = [name for name in passthrough_cols if name.lower() != "text"]
    aliased_cols = [f"carried_{i}" for i in range(len(retained_cols))]
    salt_cols = [*aliased_cols, "html"]

    def join_common_paths(df: DataFrame) -> DataFrame:
        if (common_bytes or 0) <= broadcast_bytes:
            return df.join(
                F.broadcast(common_paths_df.drop("has_rare")), "host", "left"
            )
        return salted_join(
            df,
            common_paths_df.drop("has_rare"),
            ["host"],
            aliased_cols or ["html"],
            "left",
        )

    input_df = pages_df.select(*map(column, retained_cols), _host(), "html").toDF(
        *aliased_cols, "host", "html"
    )
    if has_rare:
        large_hosts_df = materialize_and_clean_shuffle(
            common_paths_df.where("has_rare").drop("common")
        )
        flagged_df = salted_join(input_df, large_hosts_df, ["host"], salt_cols, "left")
        keyed_df = flagged_df.where("has_rare").withColumn(
            "page_key", F.unhex(F.sha2("html", 256))
        )
        rare_paths_df = _find_rare_paths(join_common_paths(keyed_df), wrappers_df)
        enriched_df = salted_join(
            keyed_df, rare_paths_df, ["host", "page_key"], salt_cols, "left"
        )
        input_df = flagged_df.where(F.col("has_rare").isNull()).unionByName(
            enriched_df, allowMissingColumns=True
        )
    else:
        input_df = input_df.withColumn("rare", F.lit(None).cast("string"))

    def extract_page_text(
        markup: str | None, common_json: str | None, rare_json: str | None
    ) -> str:
        wrapper = (
            ChainMap(_deserialize_wrapper(common_json), _deserialize_wrapper(rare_json))
            if rare_json
            else _deserialize_wrapper(common_json)
        )
        return _WrappedPage(parse_page(markup), wrapper).main_text()

    def extract_batch(*inputs: pa.Array) -> Columns:
        return [
            list(map(extract_page_text, *(values.to_pylist() for values in inputs)))
        ]

    texts_df = annotate(
        join_common_paths(input_df),
        ["html", "common", "rare"],
        extract_batch,
        "text string",
        aliased_cols,
    )
    return texts_df.toDF(*retained_cols, "text")


def _find_rare_paths(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Return, per ``host`` and ``page_key``, the ``rare`` paths a page uses outside its host's ``common`` paths."""

    def list_missing_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            missing = []
            for host, page_key, markup, common_json in zip(*batch.to_pydict().values()):
                common_paths = _deserialize_wrapper(common_json)
                missing += [
                    (host, page_key, path)
                    for path in _group_by_path(parse_page(markup))
                    if path not in common_paths
                ]
            if missing:
                yield list(zip(*missing))

    input_df = pages_df.select("host", "page_key", "html", "common")
    missing_paths_df = materialize_and_clean_shuffle(
        map_slices(
            input_df, list_missing_paths, "host string, page_key binary, path string"
        ).distinct()
    )
    matched_df = salted_join(
        missing_paths_df,
        wrappers_df.select("host", "path", *PathStats._fields),
        ["host", "path"],
        ["page_key"],
    )
    return matched_df.groupBy("host", "page_key").agg(
        _serialize_wrapper(F.lit(True)).alias("rare")
    )


class _WrappedPage:
    """A page matched against a wrapper. Extraction decisions use per-path averages across the host."""

    def __init__(self, root: Element, wrapper: Mapping[str, PathStats]):
        self._root = root
        self._elements = _group_by_path(root)
        self._places = {
            path: wrapper.get(path) or _compute_path_stats(elements)
            for path, elements in self._elements.items()
        }
        self._prose: dict[str, float] = {}
        # If no text varies, the pages are duplicates and cannot be used to identify template text.
        self._weigh("", copies=True)
        if any(
            score and self._places[path].varies for path, score in self._prose.items()
        ):
            self._weigh("", copies=False)

    def main_text(self) -> str:
        content_path = ""
        while child_path := self._narrower(content_path):
            content_path = child_path
        return " ".join(
            self._blocks(self._root, "", content_path, wanted=not content_path)
        )

    def _children(self, path: str) -> dict[str, Element]:
        """Map each direct child path to a representative element, excluding boilerplate."""
        children = (
            child
            for parent in self._elements[path]
            if not parent.furniture
            for child in parent.children
        )
        return {
            f"{path}/{child.label}": child for child in children if not child.furniture
        }

    def _weigh(self, path: str, copies: bool) -> float:
        """Compute and store a path's content score: the average prose characters per page in its subtree."""
        tag, total = self._elements[path][0].tag, 0.0
        for child_path, child in self._children(path).items():
            if child.tag != TEXT:
                total += self._weigh(child_path, copies)
                continue
            stats = self._places[child_path]
            avg_chars = stats.chars / stats.pages
            min_support = (
                2
                if tag not in HEADINGS and avg_chars <= MAX_NOTICE_CHARS
                else MIN_SUPPORT_PAGES
            )
            is_template = not copies and not stats.varies and stats.pages >= min_support
            is_menu = (
                tag not in HEADINGS
                and tag != "p"
                and stats.link_chars > MENU_LINK_DENSITY * stats.chars
            )
            self._prose[child_path] = 0.0 if is_template or is_menu else avg_chars
            total += self._prose[child_path]
        self._prose[path] = total
        return total

    def _narrower(self, path: str) -> str | None:
        """Return the path of the single child container that holds the article, or None.

        Prefer a container with an article or main element, then one with the title, then one with most of the
        prose. Only the first rule applies if significant prose lies outside the containers and would be dropped.
        """
        children = self._children(path)
        total = self._prose[path]
        container_paths = [
            child_path
            for child_path, child in children.items()
            if child.tag in CONTAINERS or "-" in child.tag
        ]
        container_paths.sort(key=lambda child_path: -self._prose[child_path])
        if (
            not container_paths
            or not total
            or self._elements[path][0].tag == "article"
            or self._is_repeated(path)
        ):
            return None
        non_container_paths = [
            child_path
            for child_path, child in children.items()
            if child_path not in container_paths and child.tag != "h1"
        ]
        non_container_score = sum(map(self._prose.get, non_container_paths))
        for tags, min_fraction in (
            (("article", "main"), 0.2),
            (("h1",), 0.2),
            ((TEXT,), 0.6),
        ):
            for child_path in container_paths:
                if self._prose[child_path] >= min_fraction * total and self._holds(
                    child_path, tags
                ):
                    return (
                        None
                        if tags == (TEXT,) and self._is_only_part(child_path, children)
                        else child_path
                    )
            if non_container_score >= (0.05 if path else 0.3) * total:
                break
        return None

    def _is_only_part(
        self, container_path: str, siblings: Mapping[str, Element]
    ) -> bool:
        """Return whether a container repeats or is separated from the title by other prose."""
        preceding_tags = [
            siblings[path].tag
            for path in takewhile(container_path.__ne__, siblings)
            if self._prose[path]
        ]
        return self._is_repeated(container_path) or "h1" in preceding_tags[:-1]

    def _holds(self, path: str, tags: Sequence[str]) -> bool:
        if not self._prose[path]:
            return False
        return self._elements[path][0].tag in tags or any(
            self._holds(child_path, tags) for child_path in self._children(path)
        )

    def _is_repeated(self, path: str) -> bool:
        """Return whether a path is in a repeated group and occurs often enough that the article spans its repeats."""
        parent_path, _, label = path.rpartition("/")
        repeated_groups = (
            group for group in self._places[parent_path].expression if group.repeated
        )
        stats = self._places[path]
        return (
            any(
                token.label == label
                for group in repeated_groups
                for token in group.tokens
            )
            and stats.uses > 1.5 * stats.pages
        )

    def _blocks(
        self, element: Element, path: str, content_path: str, wanted: bool
    ) -> Iterator[str]:
        """Yield the text of the data slots under ``content_path``, plus the title if it lies outside that path."""
        for child in element.children:
            child_path = f"{path}/{child.label}"
            if (
                child.furniture
                or not self._prose[child_path]
                or (not content_path and _is_list_of_links(child))
            ):
                continue
            if child.tag != TEXT:
                is_title = (
                    not wanted
                    and child.tag == "h1"
                    and not self._holds(content_path, ("h1",))
                )
                yield from self._blocks(
                    child,
                    child_path,
                    content_path,
                    wanted or is_title or child_path == content_path,
                )
            elif wanted:
                yield child.text


def _is_list_of_links(element: Element) -> bool:
    """Detect menus by link density. Without an article container, they can share a path with the article's lists."""
    link_chars = (
        sum(node.link_chars for node in element.walk())
        if element.tag in ("ul", "ol")
        else 0
    )
    return bool(link_chars) and link_chars > MENU_LINK_DENSITY * element.chars()


def _host() -> Column:
    hostname = F.regexp_extract(
        F.lower(F.trim("url")), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(hostname, F.lit(""))


def _group_by_path(root: Element) -> dict[str, list[Element]]:
    elements_by_path: dict[str, list[Element]] = defaultdict(list)
    queue = [("", root)]
    for path, element in queue:
        elements_by_path[path].append(element)
        queue += [(f"{path}/{child.label}", child) for child in element.children]
    return elements_by_path


def _compute_path_stats(elements: Sequence[Element]) -> PathStats:
    """Compute the statistics for one path on a single page."""
    if elements[0].tag == TEXT:
        text = "".join(element.text for element in elements)
        digest = xxhash.xxh3_64_intdigest(text.encode()) >> 1
        return PathStats(
            (),
            1,
            len(elements),
            len(text),
            sum(element.link_chars for element in elements),
            digest,
            digest,
        )
    label_sequences = dict.fromkeys(
        tuple(child.label for child in element.children) for element in elements
    )
    return PathStats(
        functools.reduce(align, map(_cached_fold, label_sequences)),
        1,
        len(elements),
        0,
        0,
        0,
        0,
    )


_cached_fold = functools.lru_cache(maxsize=1 << 10)(fold)


def _path_stats_to_columns(
    keyed_stats: Sequence[tuple[tuple[str, str], PathStats]],
) -> Columns:
    return list(
        zip(
            *(
                (*key, written(stats.expression), *stats[1:])
                for key, stats in keyed_stats
            )
        )
    )


def _parse_path_stats(expression: str, *counts: int) -> PathStats:
    return PathStats(from_written(expression), *counts)


def _serialize_wrapper(condition: Column) -> Column:
    return F.to_json(
        F.collect_list(F.when(condition, F.struct("path", *PathStats._fields)))
    )


@functools.lru_cache(maxsize=128)
def _deserialize_wrapper(wrapper: str | None) -> dict[str, PathStats]:
    return {
        row["path"]: _parse_path_stats(*itemgetter(*PathStats._fields)(row))
        for row in json.loads(wrapper or "[]")
    }
