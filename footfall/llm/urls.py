"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_INERT_HTML = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?\s*canonical\b)[^<>]*>"""
_BASE_TAG = r"(?i)<base(?=\s)(?=[^<>]*\shref\s*=)[^<>]*>"
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return lower_ascii(host)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_url(url: Column) -> Column:
    """Normalize a URL: use `https`, lowercase the host, drop the fragment and replace an empty path with `/`.

    Returns null for a URL without a host.
    """
    path, query = F.nullif(extract_path(url), F.lit("")), F.regexp_extract(
        url, r"://[^?#]*(\?[^#]+)?", 1
    )
    return F.concat(
        F.lit("https://"),
        F.nullif(extract_host(url), F.lit("")),
        F.coalesce(path, F.lit("/")),
        query,
    )


def resolve_url(link: Column, base: Column) -> Column:
    """Resolve `link` against the URL `base`. Returns null for links such as `mailto:`."""
    origin = F.concat(F.lit("https://"), extract_host(base))
    path = extract_path(base)
    link_path, query_and_fragment = F.regexp_extract(
        link, r"\A[^?#]*", 0
    ), F.regexp_extract(link, r"(?s)[?#].*", 0)
    base_dir = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))
    merged_path = F.when(link.startswith("/"), link_path).otherwise(
        F.concat(base_dir, link_path)
    )
    return (
        F.when(
            link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(link.rlike(r"\A[^:]*://"), link),
        )
        .when(link.startswith("//"), F.concat(F.lit("https:"), link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link_path == "", base)
        .otherwise(
            F.concat(origin, _remove_dot_segments(merged_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def extract_canonical_and_redirect_links(html: Column) -> Column:
    """Extract (base, link) for each canonical link and refresh redirect of a page, ignoring comments and scripts.

    Neither value is resolved or normalized. `base` is the href of the page's `<base>` tag, or empty.
    """

    def extract_url(tag: Column, url_pattern: str) -> Column:
        return F.replace(
            F.regexp_extract(tag, url_pattern, 1), F.lit("&amp;"), F.lit("&")
        )

    def extract_urls(markup: Column, tag_pattern: str, url_pattern: str) -> Column:
        return F.transform(
            F.regexp_extract_all(markup, F.lit(tag_pattern), 0),
            lambda tag: extract_url(tag, url_pattern),
        )

    def extract_base_and_links(markup: Column) -> Column:
        links = F.concat(
            extract_urls(markup, _CANONICAL_TAG, _HREF),
            extract_urls(markup, _REFRESH_TAG, _REFRESH_TARGET),
        )
        return F.struct(
            extract_url(F.regexp_extract(markup, _BASE_TAG, 0), _HREF).alias("base"),
            links.alias("links"),
        )

    def pair_links_with_base(page: Column) -> Column:
        links = F.array_remove(F.array_distinct(page["links"]), "")
        return F.transform(
            links, lambda link: F.struct(page["base"].alias("base"), link.alias("link"))
        )

    stripped_html = F.array(
        F.regexp_replace(F.coalesce(html, F.lit("")), _INERT_HTML, "")
    )
    return F.flatten(
        F.transform(
            F.transform(stripped_html, extract_base_and_links), pair_links_with_base
        )
    )
