"""Word splitting for tracked terms and post texts.

Words are the pieces between characters that are not a Unicode letter, digit
or underscore, lower-cased, with empty pieces dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = "[^\\p{L}\\p{Nd}_]+"


def words(text: Column) -> Column:
    """Array of the lower-cased words of `text`, in order (empty for NULL text)."""
    pieces = F.split(F.coalesce(text, F.lit("")), NON_WORD)
    return F.transform(F.filter(pieces, lambda w: w != F.lit("")), F.lower)
