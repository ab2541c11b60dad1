"""Names as people type them, brought to one form before they are compared."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An unbroken run of letters, accents and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower case and composed Unicode form, no outer white space, one space for each inner run of it.

    A NULL name stays NULL. Spark has no function for composed forms, hence the Arrow batches.
    """
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name.lower()).split()), na_action="ignore")


def name_words(plain: Column) -> Column:
    """The distinct words of a name that :func:`plain_name` returned; none for NULL."""
    return F.coalesce(F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))), F.array().cast("array<string>"))
