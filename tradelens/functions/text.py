"""Text expressions: folding name spellings and the text form of report keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Fold a name for spelling comparison: Unicode NFC, full lower case, outer white space removed.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched
    pandas UDF. Callers apply it after aggregating to distinct names, so it
    sees one row per spelling rather than one per record.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip(),
        na_action="ignore",
    )


def key_text(key: Column | str) -> Column:
    """A key's text as written in a report file: its string form, empty when null."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(key.cast("string"), F.lit(""))
