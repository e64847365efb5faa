"""Column expressions for client IP addresses, which are stored and compared as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"\d{1,3}(?:\.\d{1,3}){3}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def is_dotted_quad(address: Column) -> Column:
    """Check for four groups of one to three digits, with no range check. This is ingestion's only address check."""
    return address.rlike(rf"^{DOTTED_QUAD}\z")


def is_ipv4(address: Column) -> Column:
    """Check for a dotted quad whose octets are at most 255. Leading zeros are allowed."""
    return address.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")


def parse_octets(address: Column) -> Column:
    """Parse a dotted quad into an array of decimal integers."""
    return F.split(address, r"\.").try_cast("array<int>")


def network_prefix(address: Column) -> Column:
    """Return the address through its second dot (``10.20.``), truncated to twelve characters (``2001:db8:abc``).

    Prefixes preserve the lexicographic order of addresses, so they can be used to range-partition a sorted list.
    """
    return F.substring(F.regexp_extract(address, r"^[^.]*\.?[^.]*\.?", 0), 1, 12)
