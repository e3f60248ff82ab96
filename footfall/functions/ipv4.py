"""Dotted IPv4 text to its unsigned 32-bit value, as a JVM expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated ASCII decimal numbers; leading zeros don't change a number.
_DOTTED = r"^0*[0-9]{1,3}(\.0*[0-9]{1,3}){3}\z"

# Width of the address prefix used to bucket range lookups (a /16).
BUCKET_SHIFT = 16


def ipv4_octets(addr: Column) -> Column:
    """The four octet texts of a dotted IPv4 address, or null (one regex test per row)."""
    return F.when(addr.rlike(_DOTTED), F.split(addr, r"\.", -1))


def octets_to_long(octets: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d when every octet is at most 255, else null."""
    parts = [F.get(octets, i).cast("bigint") for i in range(4)]
    valid = parts[0] <= 255
    for o in parts[1:]:
        valid = valid & (o <= 255)
    return F.when(valid, parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3])


def ipv4_to_long(addr: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted address, else null."""
    return octets_to_long(ipv4_octets(addr))


def ip_bucket(ip: Column) -> Column:
    """The /16 block of an address value."""
    return F.shiftright(ip, BUCKET_SHIFT)
