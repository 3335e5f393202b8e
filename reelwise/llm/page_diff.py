"""Main text extraction by diffing each page against the page on the same host with the nearest URL path.

Neighboring pages share a template, so lines in their longest common subsequence (LCS) are removed as boilerplate.
Markup, where available, handles two cases that a diff cannot: boilerplate is removed even if it varies between pages,
as ads and comments do, and prose in a marked article is kept even if the neighbor quotes it.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import id_salt, lookup_join, shuffle_join
from reelwise.cluster.ranking import with_row_number
from reelwise.cluster.scratch import Scratch
from reelwise.llm.html_lines import Line, extract_lines
from reelwise.llm.rows import utf8, with_text_columns
from reelwise.llm.texts import Texts
from reelwise.llm.urls import extract_host, extract_path


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the full ``html`` with one line per block, and ``n_shared_lines``.

    A page's neighbor is the previous or next page on its host in path order, whichever has the longer common path
    prefix; ties go to the previous page. A neighbor containing all of the page's text is treated as a mirror, and the
    other one is tried instead. Pages without a host or neighbor fall back to markup alone, and null or empty html
    yields empty text. All rows are preserved, duplicate rows get the same text, and output columns overwrite existing
    columns of the same name.
    """
    url = F.col("url")
    pages = pages.drop("text", "n_shared_lines")
    keyed = pages.select(
        F.struct("*").alias("row"),
        id_salt(pages).alias("salt"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.md5(
            F.concat(F.md5(utf8("html")), extract_host(url), extract_path(url))
        ).alias("page"),
    )
    with Scratch(pages.sparkSession) as scratch:
        pages_with_host = keyed.filter("host != ''").select(
            "host", "path", "page", "salt", "row.html"
        )
        outlines = with_text_columns(
            pages_with_host,
            _build_outlines,
            "lines array<long>, eligible array<boolean>",
            "html",
        )
        outlines = scratch.store(outlines.drop("html"))
        # Diff duplicate pages only once, then replicate the result for each of their salts.
        shared = _find_shared_lines(outlines.drop("salt").dropDuplicates(["page"]))
        shared = scratch.keep(
            shuffle_join(shared, outlines.select("page", "salt").distinct(), "page")
        )
    joined = lookup_join(keyed, shared, ["page", "salt"], "left", hot_keys=False)
    shared_indices = F.coalesce("shared", F.array())
    return joined.select(
        "row.*",
        _main_text(utf8("row.html"), shared_indices).alias("text"),
        F.size(shared_indices).cast("long").alias("n_shared_lines"),
    )


def with_markup_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the main text extracted from each page's markup alone, without a shuffle."""
    return pages.withColumn(
        "text", _main_text(utf8("html"), F.array().cast("array<int>"))
    )


def _find_shared_lines(outlines: DataFrame) -> DataFrame:
    """Return ``(page, shared)``, the indices of the lines that each page has in common with its neighbor.

    Pages are numbered by a range sort across all hosts and grouped with their two adjacent pages, so large hosts do
    not cause skew.
    """
    numbered = with_row_number(outlines, ["host", "path", "page"], "number")
    replicated = numbered.selectExpr(
        "explode(array(-1, 0, 1)) AS side", "number", "struct(*) AS outline"
    )
    grouped = replicated.groupBy(F.col("number") - F.col("side")).agg(
        F.expr("collect_list(struct(side, outline)) AS met")
    )
    grouped = grouped.selectExpr(
        "met", "get(filter(met, m -> m.side = 0), 0).outline AS own"
    ).filter("own IS NOT NULL")
    first_mismatch = """array_position(concat(
        zip_with(split(own.path, ''), split(m.outline.path, ''), (a, b) -> a <=> b), array(false)), false)"""
    nearest_first = f"""sort_array(transform(
        filter(met, m -> m.side != 0 AND m.outline.host = own.host),
        m -> struct(-{first_mismatch} AS distance, m.side, m.outline.lines))).lines"""
    shared = F.arrow_udf(_diff_with_neighbors, "array<int>")(
        "own.lines", "own.eligible", F.expr(nearest_first)
    )
    return grouped.select(
        "own.page", F.explode(F.array(shared)).alias("shared")
    ).filter("size(shared) > 0")


def _parse_page(html: bytes) -> tuple[list[Line], list[bool]]:
    """Return a page's lines and a mask of those eligible to be main text according to the markup."""
    lines = extract_lines(html.decode(errors="replace"))
    has_article = any(line.in_article and not line.furniture for line in lines)
    return lines, [
        not line.furniture and line.in_article == has_article for line in lines
    ]


def _build_outlines(htmls: Texts) -> dict:
    pages = [_parse_page(html) for html in htmls]
    hashes = [
        [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        for lines, _ in pages
    ]
    return {"lines": hashes, "eligible": [eligible for _, eligible in pages]}


def _diff_with_neighbors(
    lines: pa.Array, eligible: pa.Array, neighbors: pa.Array
) -> pa.Array:
    def diff_page(
        page_lines: pa.ListScalar,
        is_eligible: pa.ListScalar,
        page_neighbors: pa.ListScalar,
    ) -> list[int]:
        for neighbor_lines in page_neighbors:
            is_shared = lcs_mask(
                np.array(page_lines.values), np.array(neighbor_lines.values)
            )
            if np.any(np.array(is_eligible.values, bool) & ~is_shared):
                return np.flatnonzero(is_shared).tolist()
        return []

    return pa.array(
        list(map(diff_page, lines, eligible, neighbors)), pa.list_(pa.int32())
    )


def _main_text(html: Column, shared: Column) -> Column:
    def strip_boilerplate(page: pa.BinaryScalar, shared_indices: pa.ListScalar) -> str:
        lines, keep_mask = _parse_page(page.as_py())
        for index in shared_indices.as_py():
            keep_mask[index] &= lines[index].in_article and lines[index].prose
        return "\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)

    @F.arrow_udf("string")
    def main_text(pages: pa.Array, shared_indices: pa.Array) -> pa.Array:
        return pa.array(
            list(map(strip_boilerplate, pages, shared_indices)), pa.string()
        )

    return main_text(html, shared)


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the elements of ``left`` in one LCS with ``right``, in linear space (Hirschberg, CACM 1975)."""
    mask = np.isin(left, right)
    left, right = left[mask], right[np.isin(right, left)]
    if len(left) > 1 and not np.array_equal(left, right):
        mid = len(left) // 2
        lcs_lengths = (
            _lcs_prefix_lengths(left[:mid], right)
            + _lcs_prefix_lengths(left[: mid - 1 : -1], right[::-1])[::-1]
        )
        split = int(lcs_lengths.argmax())
        half_masks = lcs_mask(left[:mid], right[:split]), lcs_mask(
            left[mid:], right[split:]
        )
        mask[mask] = np.concatenate(half_masks)
    return mask


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for element in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == element))
        )
    return lengths
