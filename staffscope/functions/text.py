"""Name normalization for matching people across records.

Spark has no Unicode normalization function, so this is a vectorized
(Arrow-batched) pandas UDF around the standard library's ``unicodedata``:
NFKC, full case folding, trimmed ends and inner white-space runs reduced to
one space. Accents are kept, so composed and decomposed forms of a letter
match while accented and plain letters do not.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def normalize_text(value: str | None) -> str | None:
    """Driver-side twin of :func:`normalize_name`, for one value."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


def normalize_name(col: Column | str) -> Column:
    """NFKC-normalized, case-folded, white-space-collapsed text."""

    # Defined inline so the executors receive the function itself and need
    # only the standard library, not this package.
    @pandas_udf("string")
    def _normalize(values):
        import unicodedata as ud

        def one(v):
            return " ".join(ud.normalize("NFKC", v).casefold().split())

        return values.map(one, na_action="ignore")

    return _normalize(F.col(col) if isinstance(col, str) else col)
