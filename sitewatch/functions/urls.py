"""URL rules: link resolution against a site origin and the crawlable test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions of static assets that are never crawled as pages.
ASSET_EXTENSIONS = (
    "woff woff2 ttf otf eot png jpg jpeg gif svg webp ico avif css js mjs map "
    "pdf zip gz mp4 mp3 webm mov xml json txt webmanifest"
).split()

# Path fragments of build artefacts and CDN helpers that are never pages.
ARTEFACT_PATHS = ("/_next/static/", "/_next/data/", "/cdn-cgi/")

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_ASSET_SUFFIX = r"\.(" + "|".join(ASSET_EXTENSIONS) + r")$"


def origin_of(url: Column) -> Column:
    """``scheme://host`` of a URL: text before the first '/' after '://'."""
    return F.regexp_extract(url, r"^(.*?://[^/]*)", 1)


def _fold_dot_segments(path: Column) -> Column:
    """Remove '.' segments; '..' drops the previous segment, never above root."""
    segments = F.split(path, "/", -1)
    folded = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == ".", acc)
        .when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(seg))),
    )
    # A trailing '.' or '..' leaves the path ending in '/'.
    trailing = F.element_at(segments, -1).isin(".", "..")
    folded = F.when(trailing, F.concat(folded, F.array(F.lit("")))).otherwise(folded)
    return F.array_join(folded, "/")


def resolve(href: Column, origin: Column) -> Column:
    """Resolve an href against the site origin (not the current page).

    Links with a scheme stay as they are, ``//host`` links get ``https:``,
    and anything else is attached below the origin with dot segments folded.
    Query and fragment are kept; nothing else is normalised.
    """
    rel = F.regexp_replace(href, r"^/", "")
    path = F.regexp_extract(rel, r"^([^?#]*)", 1)
    rest = F.regexp_extract(rel, r"(?s)^[^?#]*(.*)$", 1)
    joined = F.concat(origin, F.lit("/"), _fold_dot_segments(path), rest)
    return (F.when(href.rlike(_SCHEME), href)
            .when(href.startswith("//"), F.concat(F.lit("https:"), href))
            .otherwise(joined))


def is_crawlable(target: Column) -> Column:
    """False for static assets and build artefacts.

    The target is lower-cased and cut at the first '?', then the first '#'.
    """
    low = F.substring_index(F.substring_index(F.lower(target), "?", 1), "#", 1)
    artefact = F.lit(False)
    for fragment in ARTEFACT_PATHS:
        artefact = artefact | low.contains(fragment)
    return ~(artefact | low.rlike(_ASSET_SUFFIX))
