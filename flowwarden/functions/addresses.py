"""Validate and classify IPv4 and IPv6 addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import when

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9A-Fa-f]{1,4}"
_IPV6_GROUPS = 8


def _trailing_groups_pattern(num_groups: int) -> str:
    """Build a regex for exactly ``num_groups`` IPv6 groups. The last two may be written as an IPv4 address."""
    if num_groups < 2:
        return _GROUP * num_groups
    return f"(?:{_GROUP}:){{{num_groups - 2}}}(?:{_GROUP}:{_GROUP}|{_IPV4})"


def _leading_groups_pattern(max_groups: int) -> str:
    return f"(?:{_GROUP}(?::{_GROUP}){{0,{max_groups - 1}}})?" if max_groups else ""


# RFC 3986, section 3.2.2: all eight groups, or at most seven around one "::". A zone ID may follow.
_IPV6_FORMS = [_trailing_groups_pattern(_IPV6_GROUPS)] + [
    f"{_leading_groups_pattern(_IPV6_GROUPS - 1 - num_trailing)}::{_trailing_groups_pattern(num_trailing)}"
    for num_trailing in range(_IPV6_GROUPS)
]
_IPV6 = f"(?:{'|'.join(_IPV6_FORMS)})(?:%[^%/]+)?"

VALID_KINDS = ("ipv4", "ipv6")


def address_kind(address: Column) -> Column:
    """Classify an address as ``missing``, ``ipv4``, ``ipv6`` or ``invalid``. The full, untrimmed string must match."""
    return (
        when(address.isNull(), "missing")
        .when(address.rlike(rf"\A{_IPV4}\z"), "ipv4")
        .when(address.rlike(rf"\A{_IPV6}\z"), "ipv6")
        .otherwise("invalid")
    )
