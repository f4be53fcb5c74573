"""Strict JSON validity, as an Arrow-batched helper.

Spark's JSON reader is lenient: it ignores trailing text and returns partial
structs for truncated documents.  Where "does this parse" decides a result,
this helper applies a strict parser to each value; extraction itself stays in
Spark's ``from_json``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.BooleanType())
def _json_object_with(text: pd.Series, key: pd.Series) -> pd.Series:
    out = []
    for t, k in zip(text, key):
        if t is None:
            out.append(False)
            continue
        try:
            doc = json.loads(t)
        except (ValueError, RecursionError):
            out.append(False)
            continue
        if not isinstance(doc, dict):
            out.append(False)
        elif k:
            out.append(isinstance(doc.get(k), list))
        else:
            out.append(True)
    return pd.Series(out, dtype=bool)


# Strict parsing is costly; keep the optimizer from duplicating it into pushed filters.
_json_object_with = _json_object_with.asNondeterministic()


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return _json_object_with(text, F.lit(""))


def is_json_object_with_list(text: Column, key: str) -> Column:
    """True when the text is one JSON object whose ``key`` holds a list."""
    return _json_object_with(text, F.lit(key))
