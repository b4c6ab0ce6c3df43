"""Main text extraction from web pages by removing site-wide boilerplate.

Every block element's subtree is hashed, and Spark counts the distinct pages per host that contain
each hash. Frequent subtrees are treated as the site's template, regardless of their markup.
Frequency cannot detect ads that change on every page, or any boilerplate on a single-page host, so
elements whose markup identifies them as boilerplate are removed as well.

Pages are parsed twice rather than stored or shuffled in parsed form, so counting shuffles only
hashes. Pages of hosts with very many templates are parsed a third time for a join on subtree hash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lower,
    regexp_extract,
    sha2,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from duecourse.llm.corpus import null_to_empty, stored_step
from duecourse.llm.html_blocks import BlockKind, Page
from duecourse.llm.tasks import Batches, Columns, map_batches, split_batches_by_bytes
from duecourse.operators.joins import join_dimension
from duecourse.sources.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
_SLICE_BYTES = 2 << 20
_KIND_MASK = 3
#: Maximum templates per host to attach to its pages as one array. Larger sets are joined by subtree.
MAX_INLINE_TEMPLATES = 1000


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a host's distinct pages on which a template must occur.

    The ``share`` requirement is waived at ``enough`` pages, because each section of a large host
    has its own template.
    """

    pages: int
    share: float
    enough: int = 100

    def is_met(self, num_pages: Column, host_pages: Column, kind: Column) -> Column:
        """Return whether a subtree of this kind on ``num_pages`` of a host's pages is a template."""
        # An entry such as "1 egg" can reach any count by chance, so count alone does not qualify
        # it. It is removed along with its enclosing list, table or box.
        meets_count = (num_pages >= self.enough) & (kind != BlockKind.ENTRY.value)
        return (num_pages >= self.pages) & (
            meets_count | (num_pages >= self.share * host_pages)
        )


OUTSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.3)
#: Articles quote and reprint each other, so removing body text requires a much higher threshold.
INSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=10, share=0.9, enough=10_000)
ARTICLE_CONTAINER_THRESHOLD = RecurrenceThreshold(pages=10, share=0.9)


def find_templates(
    pages: DataFrame,
    outside_threshold: RecurrenceThreshold = OUTSIDE_ARTICLE_THRESHOLD,
    inside_threshold: RecurrenceThreshold = INSIDE_ARTICLE_THRESHOLD,
    container_threshold: RecurrenceThreshold = ARTICLE_CONTAINER_THRESHOLD,
) -> DataFrame:
    """Return one row per template, with its ``host`` and ``subtree`` hash.

    Each host with enough pages for template detection also gets a marker row with a null
    ``subtree``. Pages with identical text are counted once, so mirrors and duplicate rows do not
    create templates. Pages without a host are ignored.
    """

    def hash_subtrees(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "html"):
            parsed = [Page(html) for html in batch["html"].to_pylist()]
            texts = [_main_text(page, range(len(page.blocks))) for page in parsed]
            text_hashes = [xxh3_64_intdigest(text.encode()) >> 1 for text in texts]
            yield batch["host"], text_hashes, [
                list(set(_template_keys(page))) for page in parsed
            ]

    def detect_templates() -> DataFrame:
        pages_with_host = (
            _with_host(pages).where(col("host") != "").select("host", "html")
        )
        schema = "host string, content long, subtrees array<long>"
        hashed = materialize(map_batches(pages_with_host, hash_subtrees, schema))
        page_counts = hashed.groupBy("host").agg(
            count_distinct("content").alias("host_pages")
        )
        candidates = (
            hashed.select("host", "content", explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(count_distinct("content").alias("pages"))
            .where(
                col("pages")
                >= min(
                    outside_threshold.pages,
                    inside_threshold.pages,
                    container_threshold.pages,
                )
            )
        )
        kind = col("subtree").bitwiseAND(_KIND_MASK)
        threshold_args = col("pages"), col("host_pages"), kind
        is_template = (
            when(col("subtree") >= 0, outside_threshold.is_met(*threshold_args))
            .when(
                kind == BlockKind.BOX.value, container_threshold.is_met(*threshold_args)
            )
            .otherwise(inside_threshold.is_met(*threshold_args))
        )
        page_counts = materialize(page_counts)
        templates = materialize(candidates).join(page_counts, "host").where(is_template)
        eligible_hosts = page_counts.where(
            col("host_pages") >= outside_threshold.pages
        ).select("host")
        return templates.select("host", "subtree").unionByName(
            eligible_hosts, allowMissingColumns=True
        )

    return stored_step(pages.sparkSession, detect_templates)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Remove template blocks from each page and extract its main text.

    The output columns are ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_blocks`` (the
    number of template blocks removed).

    The text consists of the remaining blocks in page order, one per line, with character references
    decoded and whitespace collapsed. If any blocks are inside an ``article`` or ``main`` element,
    only those are used. Otherwise all are used, unless the host has too few pages for template
    detection. In that case, extraction falls back to the innermost element containing the headline
    and most of the text.

    Null or empty HTML produces an empty text, and long pages are not truncated. Every input row
    produces an output row, including duplicates and rows with a null id or URL.
    """

    def extract_text(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "html"):
            texts, removed_counts = [], []
            for html, keys in zip(
                batch["html"].to_pylist(), batch["templates"].to_pylist()
            ):
                page = Page(html)
                block_indices = _non_template_block_indices(page, set(keys or ()))
                texts.append(_main_text(page, block_indices, counted=keys is not None))
                removed_counts.append(len(page.blocks) - len(block_indices))
            yield batch["page_id"], batch["url"], texts, list(
                map(len, texts)
            ), removed_counts

    schema = "page_id long, url string, text string, n_chars long, template_blocks long"
    return map_batches(
        _with_templates(_with_host(pages), templates), extract_text, schema
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``templates`` array column to each page.

    The array holds all of the host's templates, or only those found on the page if the host exceeds
    ``MAX_INLINE_TEMPLATES``. It is null if the host had too few pages for template detection.
    """
    spark = pages.sparkSession
    templates_agg = collect_list("subtree").alias("templates")
    template_counts = templates.groupBy("host").count()
    large_hosts = materialize(
        template_counts.where(col("count") > MAX_INLINE_TEMPLATES).select("host")
    )

    def join_on_host(df: DataFrame, hosts: DataFrame, how: str) -> DataFrame:
        return join_dimension(df, hosts, ["host"], how, census=df)

    host_templates = materialize(
        join_on_host(templates, large_hosts, "left_anti")
        .groupBy("host")
        .agg(templates_agg)
    )
    if large_hosts.isEmpty():
        return join_on_host(pages, host_templates, "left")
    keyed_pages = join_on_host(pages, large_hosts, "left_semi").withColumn(
        "page", unhex(sha2("html", 256))
    )

    def hash_subtrees(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES, "html"):
            keys = [
                list(set(_template_keys(Page(html))))
                for html in batch["html"].to_pylist()
            ]
            yield batch["host"], batch["page"], keys

    def match_templates() -> DataFrame:
        hashed = map_batches(
            keyed_pages, hash_subtrees, "host string, page binary, subtrees array<long>"
        )
        subtrees = hashed.select("host", "page", explode("subtrees").alias("subtree"))
        matches = join_dimension(subtrees, templates, ["host", "subtree"], "left_semi")
        return matches.distinct().groupBy("host", "page").agg(templates_agg)

    large_host_pages = join_dimension(
        keyed_pages,
        stored_step(spark, match_templates),
        ["host", "page"],
        "left",
        census=keyed_pages,
    )
    small_host_pages = join_on_host(
        join_on_host(pages, large_hosts, "left_anti"), host_templates, "left"
    )
    large_host_pages = large_host_pages.withColumn(
        "templates", coalesce("templates", array())
    )
    return small_host_pages.unionByName(large_host_pages.drop("page"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower(null_to_empty("url")), _HOST_PATTERN, 1).alias("host")
    url = col("url").cast("string")
    return pages.select(col("page_id").cast("long"), url, host, null_to_empty("html"))


def _template_keys(page: Page) -> list[int]:
    """Return each subtree's hash, with its kind encoded in the low bits.

    Keys inside an article are negative so that they are counted separately.
    """
    return [
        ((~subtree.digest if subtree.in_article else subtree.digest) & ~_KIND_MASK)
        | subtree.kind
        for subtree in page.subtrees
    ]


def _non_template_block_indices(page: Page, templates: set[int]) -> list[int]:
    """Return the indices of the blocks outside all template subtrees."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for subtree, key in zip(page.subtrees, _template_keys(page)):
        if key in templates:
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.end] -= 1
    return [i for i, depth in enumerate(accumulate(depth_deltas[:-1])) if not depth]


def _main_text(page: Page, block_indices: Iterable[int], counted: bool = False) -> str:
    content_indices = [i for i in block_indices if not page.blocks[i].furniture]
    article_indices = [i for i in content_indices if page.blocks[i].in_article]
    main_indices = article_indices or (
        content_indices if counted else _find_headline_content(page, content_indices)
    )
    return "\n".join(page.blocks[i].text for i in main_indices)


def _find_headline_content(page: Page, indices: list[int]) -> list[int]:
    """Narrow ``indices`` to the innermost element with the first headline and most other text."""
    headline_index = next((i for i in indices if page.blocks[i].is_headline), None)
    if headline_index is None:
        return indices
    text_lengths = [len(page.blocks[i].text) * (i != headline_index) for i in indices]
    prefix_sums = [0, *accumulate(text_lengths)]
    # Subtrees are listed in post-order, so inner elements come first.
    for subtree in page.subtrees:
        if subtree.first <= headline_index < subtree.end:
            start = bisect_left(indices, subtree.first)
            end = bisect_left(indices, subtree.end)
            if 2 * (prefix_sums[end] - prefix_sums[start]) > prefix_sums[-1]:
                return indices[start:end]
    return indices
