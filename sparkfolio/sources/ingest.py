"""Typed ingest: column types chosen by rules on column names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def typed_by_name(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast each column to the type of the first rule whose pattern matches its name.

    Casts are lenient (``try_cast``): values that do not convert become null.
    Identifier-like text (block groups with leading zeros) stays text unless a
    rule says otherwise.
    """
    cols = []
    for name in df.columns:
        target = next((t for pat, t in rules if re.search(pat, name)), None)
        c = F.col(f"`{name}`")
        if target is None:
            cols.append(c)
        elif dict(df.dtypes)[name] == target or (target == "int" and dict(df.dtypes)[name] == "int"):
            cols.append(c)
        else:
            cols.append(c.try_cast(target).alias(name))
    return df.select(*cols)
