"""Text cleaning: zip padding, title case, token normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits text into alternating runs of Unicode letters and of everything else.
LETTER_RUNS = r"\p{L}+|\P{L}+"
# Leading or trailing Unicode white space, tabs and line breaks included.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def pad_zip(c: Column, width: int = 5) -> Column:
    """Zip prefix as decimal text, left-padded with zeros; never truncated."""
    s = c.cast("string")
    return F.lpad(s, F.greatest(F.lit(width), F.length(s)), "0")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Characters that are not letters (spaces, apostrophes, hyphens, digits and
    combining marks) are kept as they are and end a run, so ``d'oeste``
    becomes ``D'Oeste`` and ``3d`` becomes ``3D``.
    """
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS), 0)
    cased = F.transform(
        runs,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 2147483647))),
        ).otherwise(t),
    )
    return F.array_join(cased, "")


def normalize_token(c: Column) -> Column:
    """Strip surrounding Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(c, EDGE_SPACE, ""))


def sentinel_to_null(c: Column, token: str) -> Column:
    """NULL where the whole value equals ``token``."""
    return F.nullif(c, F.lit(token))


def prettify_label(c: Column) -> Column:
    """Snake-case label to words: lower-case, ``_`` to space, then title case."""
    return title_case(F.translate(F.lower(c), "_", " "))
