"""Column expressions that read SEO signals, text and headings out of HTML.

All of them are built-in regular-expression functions, so they run inside
whole-stage code generation with no Python in the hot path.  Patterns use
Java syntax; ``(?iu)`` is case-insensitive with Unicode case folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewatch.functions.text import strip_ws, untag

# Page signal patterns; each single value takes the first match.
TITLE = r"(?ius)<title[^>]*>(.*?)</title>"
META_NAME_FIRST = r"""(?iu)<meta[^>]+name=["']description["'][^>]+content=["']([^"']*)"""
META_CONTENT_FIRST = r"""(?iu)<meta[^>]+content=["']([^"']*)["'][^>]+name=["']description["']"""
H1_OPEN = r"(?iu)<h1[^>]*>"
CANONICAL = r"""(?iu)<link[^>]+rel=["']canonical["'][^>]+href=["']([^"']*)"""
NOINDEX = r"""(?iu)content=["'][^"']*noindex"""
IMG_NO_ALT = r"(?iuU)<img(?![^>]*\balt\s*=)[^>]*>"
OPEN_GRAPH = r"""(?iu)property=["']og:"""
JSON_LD = r"(?iu)application/ld\+json"

# Link, text and heading patterns.
HREF = r"""(?iu)href=["']([^"'#?][^"']*)["']"""
NON_TEXT = r"(?ius)<(script|style)[^>]*>.*?</(script|style)>"
H1_BLOCK = r"(?ius)<h1[^>]*>(.*?)</h1>"
H2_BLOCK = r"(?ius)<h2[^>]*>(.*?)</h2>"
TOKEN = r"(?U)\b[a-z][a-z-]{2,}\b"


def title(body: Column) -> Column:
    return strip_ws(untag(F.regexp_extract(body, TITLE, 1)))


def meta_description(body: Column) -> Column:
    """Name-first pattern wins whenever it matches, even with an empty value."""
    return strip_ws(
        F.when(body.rlike(META_NAME_FIRST), F.regexp_extract(body, META_NAME_FIRST, 1))
        .otherwise(F.regexp_extract(body, META_CONTENT_FIRST, 1)))


def h1_count(body: Column) -> Column:
    return F.regexp_count(body, F.lit(H1_OPEN)).cast("int")


def canonical(body: Column) -> Column:
    return strip_ws(F.regexp_extract(body, CANONICAL, 1))


def noindex(body: Column) -> Column:
    return body.rlike(NOINDEX)


def images_missing_alt(body: Column) -> Column:
    return F.regexp_count(body, F.lit(IMG_NO_ALT)).cast("int")


def has_og_tags(body: Column) -> Column:
    return body.rlike(OPEN_GRAPH)


def has_schema(body: Column) -> Column:
    return body.rlike(JSON_LD)


def hrefs(body: Column) -> Column:
    """Every href value in document order."""
    return F.regexp_extract_all(body, F.lit(HREF), F.lit(1))


def plain_text(body: Column) -> Column:
    """Scripts and styles removed, tags to spaces, white space collapsed,
    stripped and lower-cased."""
    no_code = F.regexp_replace(body, NON_TEXT, "")
    spaced = F.regexp_replace(no_code, r"<[^>]+>", " ")
    collapsed = F.regexp_replace(spaced, r"(?U)\s+", " ")
    return F.lower(strip_ws(collapsed))


def headings(body: Column, pattern: str) -> Column:
    """Inner texts of every match of a heading pattern, untagged, stripped."""
    found = F.regexp_extract_all(body, F.lit(pattern), F.lit(1))
    return F.transform(found, lambda h: strip_ws(untag(h)))


def tokens(text: Column) -> Column:
    """Ordered word tokens of lower-cased text (Unicode word boundaries)."""
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
