"""Column expressions over sample tag strings and label lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tag marking a sample as malicious; removed (first occurrence only) from the labels.
MALICIOUS_TAG = "malicious"
#: Substring that marks a sample as benign anywhere in its tag string (case-sensitive).
BENIGN_MARK = "benign"


def is_benign(tags: Column) -> Column:
    """True when the tag string contains ``benign`` anywhere, ``not_benign`` included."""
    return tags.contains(BENIGN_MARK)


def keeps_for_extraction(tags: Column) -> Column:
    """Rows whose tags are present and not benign feed feature extraction."""
    return tags.isNotNull() & ~is_benign(tags)


def tag_elements(tags: Column) -> Column:
    """The tag string without its first and last character, split on ',' untrimmed."""
    inner = tags.substr(F.lit(2), F.length(tags) - 2)
    return F.split(inner, ",", -1)


def remove_first(arr: Column, value: str) -> Column:
    """Remove only the first element equal to ``value`` (``array_remove`` drops all)."""
    pos = F.array_position(arr, value)
    return F.when(pos > 0, F.filter(arr, lambda x, i: i != pos - 1)).otherwise(arr)


def parse_labels(tags: Column) -> Column:
    """Tag string to labels: strip braces, split, drop the first ``malicious``."""
    return remove_first(tag_elements(tags), MALICIOUS_TAG)


def label_set(ids: Column) -> Column:
    """Distinct ids in ascending order: the set identity of a label list."""
    return F.array_sort(F.array_distinct(ids))
