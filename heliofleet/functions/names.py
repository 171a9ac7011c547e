"""Column expressions for matching and parsing channel, PV string and file names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    lit,
    replace,
    substring,
    substring_index,
    url_encode,
    when,
)

from heliofleet.functions.numeric import ColumnOrName, to_column

# Lengths of the prefixes that identify the parent equipment in a PV string name such as U0007_CB01.M02.S03.
BOX_PREFIX_LENGTH = 10
MPPT_PREFIX_LENGTH = 14
SHORT_MPPT_PREFIX_LENGTH = 11


def matches_pattern(name: ColumnOrName, pattern: str) -> Column:
    """Check whether a regular expression matches anywhere in the name, ignoring ASCII case."""
    return to_column(name).rlike(f"(?i){pattern}")


def contains_any(name: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the name contains any keyword as a literal substring, ignoring ASCII case."""
    alternatives = [re.escape(keyword) for keyword in keywords]
    return matches_pattern(name, "|".join(alternatives)) if alternatives else lit(False)


def combiner_box(string_name: ColumnOrName = "string_name") -> Column:
    """Extract the combiner box ID from a PV string name."""
    return substring(string_name, 1, BOX_PREFIX_LENGTH)


def mppt_input(string_name: ColumnOrName = "string_name") -> Column:
    """Extract the inverter's MPPT (maximum power point tracker) input ID from a PV string name."""
    length = when(
        F.length(string_name) > MPPT_PREFIX_LENGTH, MPPT_PREFIX_LENGTH
    ).otherwise(SHORT_MPPT_PREFIX_LENGTH)
    return left(string_name, length)


def device(string_name: ColumnOrName = "string_name") -> Column:
    """Extract the monitoring device ID (the text before the first underscore) from a PV string name."""
    return substring_index(string_name, "_", 1)


def file_name(file_path: ColumnOrName = "file_path") -> Column:
    """Return the basename of a path: the text after the last slash."""
    return substring_index(file_path, "/", -1)


def encode_path_segment(text: ColumnOrName) -> Column:
    """URL-encode text as a single ASCII path segment, preventing path traversal and name collisions."""
    return replace(
        replace(url_encode(text), lit("."), lit("%2E")), lit("*"), lit("%2A")
    )
