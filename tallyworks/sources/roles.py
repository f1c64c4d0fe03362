"""Rules for mapping unknown headers to the dashboard's four columns.

Each role resolves to the first of its ``names`` with an exact match. If none matches, date and
customer fall back to the leftmost column whose name contains one of their ``fragments``
(case-insensitive), revenue to the leftmost numeric column, and segment to the leftmost text column.
"""

from typing import NamedTuple


class ColumnRole(NamedTuple):
    """Exact column names and fallback substrings that identify a role's source column."""

    names: tuple[str, ...]
    fragments: tuple[str, ...] = ()


DATE = ColumnRole(("transaction_date", "date"), ("date", "time"))
REVENUE = ColumnRole(("amount", "revenue"))
SEGMENT = ColumnRole(("customer_type", "segment"))
CUSTOMER = ColumnRole(("customer_id",), ("id", "user", "customer"))

# Defaults used when no column matches the segment or customer role.
DEFAULT_SEGMENT = "General"
GENERATED_ID_FORMAT = "CUST_%04d"
