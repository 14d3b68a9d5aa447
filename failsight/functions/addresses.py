"""Source address checks and network prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 without leading zeros, sign or white space.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ipv4(ip) -> Column:
    """True when ``ip`` is four dot-separated decimal numbers 0-255, no padding."""
    return F.coalesce(_c(ip).rlike(IPV4_PATTERN), F.lit(False))


def address_kind(ip) -> Column:
    """Classify a source address: null, empty, padded, ipv4, ipv6 or other."""
    ip = _c(ip)
    return (F.when(ip.isNull(), "null")
            .when(ip == "", "empty")
            .when(ip != F.regexp_replace(ip, r"^\s+|\s+$", ""), "padded")
            .when(ip.rlike(IPV4_PATTERN), "ipv4")
            .when(ip.contains(":"), "ipv6")
            .otherwise("other"))


def network_prefix(ip, prefix_len: int) -> Column:
    """CIDR text of the /16 or /24 network holding a valid IPv4 ``ip``; null
    when ``ip`` is not a well-formed IPv4 address."""
    parts = F.split(_c(ip), r"\.")
    octet = [F.get(parts, i) for i in range(3)]
    if prefix_len == 16:
        net = F.concat(octet[0], F.lit("."), octet[1], F.lit(".0.0/16"))
    elif prefix_len == 24:
        net = F.concat(octet[0], F.lit("."), octet[1], F.lit("."), octet[2], F.lit(".0/24"))
    else:
        raise ValueError("prefix_len must be 16 or 24")
    return F.when(is_ipv4(ip), net)


def address_number(ip) -> Column:
    """A well-formed IPv4 address as a number from 0 to 2^32 - 1; null for any other text."""
    parts = F.split(_c(ip), r"\.")
    number = sum((F.get(parts, F.lit(i)).try_cast("long") * (1 << (24 - 8 * i)) for i in range(4)), F.lit(0))
    return F.when(is_ipv4(ip), number)


def address_text(number) -> Column:
    """The dotted form of an address number; the inverse of :func:`address_number`."""
    return F.concat_ws(".", *(F.shiftright(_c(number), 24 - 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in range(4)))
