"""Online key encoding: ``<entity>:<feature>`` holds a value and
``<entity>:<feature>:timestamp`` its write time.

Entity ids may themselves contain ':', so keys are always decoded from the right: the
feature name is the part after the last ':' (feature names never contain one).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_SUFFIX = ":timestamp"
_LAST_COLON = r"(?s)^(.*):([^:]*)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_key(entity: str | Column, feature: str | Column) -> Column:
    return F.concat(_col(entity), F.lit(":"), _col(feature))


def timestamp_key(entity: str | Column, feature: str | Column) -> Column:
    return F.concat(_col(entity), F.lit(":"), _col(feature), F.lit(TIMESTAMP_SUFFIX))


def is_timestamp_key(key: str | Column) -> Column:
    """A key ending in ':timestamp' whose remainder still contains a ':'."""
    key = _col(key)
    rest = strip_timestamp_suffix(key)
    return key.endswith(TIMESTAMP_SUFFIX) & rest.contains(":")


def strip_timestamp_suffix(key: str | Column) -> Column:
    """The key without a trailing ':timestamp' (other keys unchanged)."""
    return F.regexp_replace(_col(key), r"(?s):timestamp$", "")


def left_of_last_colon(text: str | Column) -> Column:
    return F.regexp_extract(_col(text), _LAST_COLON, 1)


def right_of_last_colon(text: str | Column) -> Column:
    return F.regexp_extract(_col(text), _LAST_COLON, 2)
