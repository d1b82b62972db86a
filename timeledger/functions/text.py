"""Text expressions: category keys and tags, display labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from timeledger.schemas import MAX_TEXT_LENGTH

# Tags that mark a category as a project or an activity, matched anywhere in
# the upper-cased name; both may occur in one name.
PROJECT_TAG = "[PROJECT]"
ACTIVITY_TAG = "[ACTIVITY]"

NO_CATEGORIES = "No categories"
NO_NAME = "No Name"
NO_SUBJECT = "No Subject"
PREVIEW_CHARS = 100


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(name: Column | str) -> Column:
    """Matching key of a category name: lower case, trailing spaces removed.

    Leading spaces and inner text are kept; no Unicode normalisation, so a
    composed and a decomposed accent are different names.
    """
    return F.lower(F.rtrim(_c(name)))


def has_tag(name: Column | str, tag: str) -> Column:
    """1 when the upper-cased name contains the tag, else 0."""
    return F.coalesce(F.upper(_c(name)).contains(tag), F.lit(False)).cast("int")


def is_project(name: Column | str) -> Column:
    return has_tag(name, PROJECT_TAG)


def is_activity(name: Column | str) -> Column:
    return has_tag(name, ACTIVITY_TAG)


def too_long(text: Column | str) -> Column:
    """True when a bounded text is longer than the stored limit (in characters)."""
    return F.coalesce(F.length(_c(text)) > MAX_TEXT_LENGTH, F.lit(False))


def preview(description: Column | str) -> Column:
    """First 100 characters plus '...' when non-empty; '' when empty; null when null."""
    d = _c(description)
    return F.when(d == "", F.lit("")).otherwise(F.concat(F.substring(d, 1, PREVIEW_CHARS), F.lit("...")))


def owner_label(user_name: Column | str, user_email: Column | str) -> Column:
    """``name (email)``, with an empty name when it is missing."""
    return F.concat(F.coalesce(_c(user_name), F.lit("")), F.lit(" ("), _c(user_email), F.lit(")"))


def names_as_json(names: Column) -> Column:
    """Compact JSON array of ``{"name": ...}`` objects, one per element, in order."""
    objects = F.transform(names, lambda n: F.struct(n.alias("name")))
    return F.to_json(objects, {"ignoreNullFields": "false"})
