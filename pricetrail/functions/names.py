"""Column expressions for item names. All name normalization lives here; other modules compare names exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.sales import SERVINGS

# File names are limited to 255 bytes. 50 characters take at most 200 bytes, which leaves room for a digest.
_MAX_NAME_BYTES = 255 - len("report=")
_READABLE_CHARACTERS = 50
_DIGEST_CHARACTERS = 32


def spaces_to_underscores(name: Column | str) -> Column:
    """Replace each space in the name with an underscore."""
    return F.translate(name, " ", "_")


def slug(name: Column | str) -> Column:
    """Build a filename-safe slug: replace spaces with underscores and keep only letters, numbers, `_`, `.` and `-`."""
    return F.regexp_replace(spaces_to_underscores(name), r"[^\p{L}\p{N}_.\-]", "")


def report_name(name: Column | str) -> Column:
    """Return the slug, or its prefix plus a digest if it is empty or too long for a file name. Items may collide."""
    name_slug = slug(name)
    return F.when(
        F.octet_length(name_slug).between(1, _MAX_NAME_BYTES), name_slug
    ).otherwise(_append_digest(name_slug, name_slug))


def unique_report_name(name: Column | str) -> Column:
    """Return the slug suffixed with a digest of the exact name, so that each item gets a unique report name."""
    return _append_digest(slug(name), name)


def name_core(name: Column | str) -> Column:
    """Normalize a name by lowercasing it and removing everything except letters and numbers."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def extract_digits(name: Column | str) -> Column:
    """Extract the digits of a name in order, e.g. to distinguish a 12-year whisky from a 15-year one."""
    return F.regexp_replace(name, "[^0-9]", "")


def serving(name: Column, tags: Sequence[str] = SERVINGS) -> Column:
    """Return the first of `tags` that the name contains, or 'other' if none matches."""
    return F.coalesce(
        *(F.when(name.contains(tag), tag) for tag in tags), F.lit("other")
    )


def drink(name: Column | str, tag: str) -> Column:
    """Extract the part of a name before its serving tag, trimming trailing spaces, dots, hyphens and slashes."""
    return F.rtrim(F.substring_index(name, tag, 1), F.lit(" .-/"))


def _append_digest(prefix: Column, hash_input: Column | str) -> Column:
    digest = F.substring(F.sha2(hash_input, 256), 1, _DIGEST_CHARACTERS)
    return F.concat(F.substring(prefix, 1, _READABLE_CHARACTERS), F.lit("~"), digest)
