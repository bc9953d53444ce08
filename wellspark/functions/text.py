"""Text cleaning expressions, all built from Spark's own string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.schemas import MISSING_TOKENS

# Leading or trailing Unicode whitespace (tabs, no-break spaces, line breaks).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# A maximal run of Unicode letters, or a maximal run of anything else.
_LETTER_OR_OTHER_RUN = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace and case are kept.

    Only the first and last character tell whether there is any to remove.
    """
    c = _col(c)
    ends = F.concat(F.substring(c, 1, 1), F.substring(c, -1, 1))
    return F.when(ends.rlike(r"(?U)\s"), F.regexp_replace(c, _EDGE_WHITESPACE, "")).otherwise(c)


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the cell is NULL or exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column | str, missing_text: str | None = None) -> Column:
    """Missing tokens become NULL (or ``missing_text``), everything else is stripped.

    A whitespace-only value becomes the empty string. ``missing_text="nan"``
    reproduces loaders that turn missing values into the text ``nan``.
    """
    cleaned = strip(null_if_missing(c))
    if missing_text is not None:
        cleaned = F.coalesce(cleaned, F.lit(missing_text))
    return cleaned


def title_case_runs(c: Column | str) -> Column:
    """Each maximal run of letters gets an upper-case first letter and lower-case rest.

    Other characters are unchanged, so ``o'kell`` gives ``O'Kell`` and
    ``ST.MARROW`` gives ``St.Marrow``. Plain words take a shorter way: between
    spaces, ``initcap`` does the same.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_LETTER_OR_OTHER_RUN), 1)
    cased = F.transform(runs, lambda run: F.when(run.rlike(r"^\p{L}"), F.initcap(run)).otherwise(run))
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).otherwise(F.array_join(cased, ""))


def clean_county(c: Column | str, missing_text: str | None = None) -> Column:
    """A registry county: cleaned as text, then title-cased by letter runs."""
    return title_case_runs(clean_text(c, missing_text))


def nonblank(c: Column | str) -> Column:
    """True when the value is neither NULL nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)
