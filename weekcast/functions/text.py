"""Text helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII blanks, the Unicode
# separator classes, NEL and the four information separators.
_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
_EDGES = f"^{_SPACE}+|{_SPACE}+$"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim``
    only removes the ASCII space); null stays null, inner spaces stay."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGES, "")


def first_present(*cols: Column | str) -> Column:
    """First value that is neither null nor the empty string."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.coalesce(*[F.when(p != "", p) for p in parts])
