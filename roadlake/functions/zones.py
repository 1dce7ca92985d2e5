"""Folding of zone spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf


def zone_key_udf():
    """Pandas UDF: NFC form, case-folded, trimmed, white-space runs collapsed.

    Built inside a function so the worker receives it by value and needs
    no import of this package.
    """

    def fold(zone):
        if zone is None:
            return None
        return " ".join(unicodedata.normalize("NFC", zone).casefold().split())

    @pandas_udf("string")
    def zone_key(zones: pd.Series) -> pd.Series:
        return zones.map(fold)

    return zone_key
