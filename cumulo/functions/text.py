"""Case- and accent-insensitive comparison keys for names.

Two names are the same when they are equal after Unicode canonical
decomposition (NFD), removal of combining marks and case folding. Blanks are
significant. Spark has no built-in NFD, so the fold runs as an Arrow-batched
pandas UDF; it is only ever applied to dimension-sized inputs (the city table
and the distinct city keys of a batch), never to every reading.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_python(text: str | None) -> str | None:
    """The comparison key of one name (``None`` stays ``None``)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return stripped.casefold()


def _make_fold_udf():
    # Built from a closure that needs only the standard library, so executors
    # can run it without this package being installed on them.
    def fold_series(values):
        import unicodedata as ud

        def fold(text):
            decomposed = ud.normalize("NFD", text)
            return "".join(ch for ch in decomposed if ud.category(ch) != "Mn").casefold()

        return values.map(fold, na_action="ignore")

    import pandas as pd

    fold_series.__annotations__ = {"values": pd.Series, "return": pd.Series}
    return F.pandas_udf(fold_series, returnType=StringType())


_FOLD_UDF = None


def fold_text(c: Column | str) -> Column:
    """Column expression of :func:`fold_python`."""
    global _FOLD_UDF
    if _FOLD_UDF is None:
        _FOLD_UDF = _make_fold_udf()
    return _FOLD_UDF(F.col(c) if isinstance(c, str) else c)
