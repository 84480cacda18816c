"""The technical audit rules: fourteen checks in nine ordered slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewatch.functions.text import decimal_text

# Thresholds of the audit rules.
TITLE_MIN, TITLE_MAX = 30, 65
META_MIN, META_MAX = 70, 160
SLOW_SECONDS = 3.0


def _n(col: Column) -> Column:
    return col.cast("string")


def issue_labels(status_code: Column, failed: Column, error: Column,
                 title_length: Column, meta_desc_length: Column, h1_count: Column,
                 load_time_s: Column, noindex: Column, images_missing_alt: Column,
                 has_og_tags: Column, has_schema: Column) -> Column:
    """Array of issue labels; a failed fetch gets only its error text.

    Each slot contributes at most one label, in slot order.
    """
    slots = [
        F.when(status_code >= 400, F.concat(F.lit("HTTP "), _n(status_code))),
        F.when(title_length == 0, F.lit("Missing title"))
        .when(title_length < TITLE_MIN, F.concat(F.lit("Title short ("), _n(title_length), F.lit(")")))
        .when(title_length > TITLE_MAX, F.concat(F.lit("Title long ("), _n(title_length), F.lit(")"))),
        F.when(meta_desc_length == 0, F.lit("Missing meta desc"))
        .when(meta_desc_length < META_MIN, F.concat(F.lit("Meta short ("), _n(meta_desc_length), F.lit(")")))
        .when(meta_desc_length > META_MAX, F.concat(F.lit("Meta long ("), _n(meta_desc_length), F.lit(")"))),
        F.when(h1_count == 0, F.lit("No H1"))
        .when(h1_count > 1, F.concat(F.lit("Multiple H1s ("), _n(h1_count), F.lit(")"))),
        F.when(load_time_s > SLOW_SECONDS, F.concat(F.lit("Slow ("), decimal_text(load_time_s), F.lit("s)"))),
        F.when(noindex, F.lit("Noindexed")),
        F.when(images_missing_alt > 0, F.concat(_n(images_missing_alt), F.lit(" img no alt"))),
        F.when(~has_og_tags, F.lit("No OG tags")),
        F.when(~has_schema, F.lit("No Schema")),
    ]
    rules = F.array_compact(F.array(*slots))
    return F.when(failed, F.array(F.coalesce(error, F.lit("")))).otherwise(rules)
