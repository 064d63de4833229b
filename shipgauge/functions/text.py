"""String helpers for repository names, logins, labels and number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    get,
    lit,
    split,
    substring,
    substring_index,
)

from shipgauge.functions.columns import ColumnOrName, as_column

LABEL_SEPARATOR = ", "
BOT_SUFFIX = "[bot]"


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points; null becomes an empty string."""
    return substring(coalesce(text, lit("")), 1, max_length)


def repo_owner(repo: ColumnOrName) -> Column:
    """Extract ``owner`` from ``owner/name``; return the whole string if it has no slash."""
    return substring_index(repo, "/", 1)


def repo_short_name(repo: ColumnOrName) -> Column:
    """Extract ``name`` from ``owner/name``; return null if there is no slash."""
    return get(split(repo, "/"), 1)


def is_bot(login: ColumnOrName) -> Column:
    """Check whether a login belongs to a bot account."""
    return as_column(login).endswith(BOT_SUFFIX)


def join_labels(labels: ColumnOrName) -> Column:
    """Concatenate the non-null names in an array of label structs; empty if there are none."""
    return concat_ws(LABEL_SEPARATOR, as_column(labels).getField("name"))


def split_labels(text: ColumnOrName) -> Column:
    """Split the output of ``join_labels`` into distinct, non-empty labels."""
    return array_distinct(array_remove(split(text, LABEL_SEPARATOR), ""))


def format_fixed_point(number: ColumnOrName, decimals: int) -> Column:
    """Format a double without thousands separators, rounding its exact binary value half-even."""
    return call_function("format_number", as_column(number), lit("0." + "0" * decimals))
