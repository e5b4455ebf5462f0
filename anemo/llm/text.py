"""Word definitions shared by the text operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  ``bytes.lower`` and ``bytes.split`` follow the
same definition: they fold only A-Z and split only on those six characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_array(text: Column) -> Column:
    """The words of a text; splitting can leave empty strings at both ends."""
    return F.split(text, SPACE + "+")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null, empty or blank one."""
    pieces = F.size(word_array(text))
    edges = text.rlike("^" + SPACE).cast("int") + text.rlike(SPACE + r"\z").cast("int")
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, 0).otherwise(pieces - edges).cast("long")
