"""Convert between IPv4 addresses or CIDR blocks and their integer representations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    ltrim,
    shiftright,
    split,
    struct,
    substring_index,
    when,
)

from opstally.functions.basics import ColumnOrName, to_column

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = r"(?:3[0-2]|[12]?[0-9])"


def _ipv4_to_long(address: Column) -> Column:
    octets = split(address, r"\.").cast("array<bigint>")
    return aggregate(octets, expr("0L"), lambda acc, octet: acc * 256 + octet)


def address_number(text: ColumnOrName) -> Column:
    """Parse an IPv4 address to a long; null if it is invalid or has whitespace or leading zeros."""
    text = to_column(text)
    return when(text.rlike(rf"\A{_IPV4_PATTERN}\z"), _ipv4_to_long(text))


def address_range(cidr: ColumnOrName) -> Column:
    """Return the ``low`` and ``high`` bounds of a CIDR block, or null if it is malformed.

    An address without a prefix length is treated as a /32. Host bits are ignored.
    """
    cidr = to_column(cidr)
    prefix_length = coalesce(get(split(cidr, "/"), 1).try_cast("int"), lit(32))
    host_mask = call_function("shiftright", lit(0xFFFFFFFF), prefix_length)
    high = address_number(substring_index(cidr, "/", 1)).bitwiseOR(host_mask)
    return when(
        cidr.rlike(rf"\A{_IPV4_PATTERN}(?:/{_PREFIX_LENGTH_PATTERN})?\z"),
        struct((high - host_mask).alias("low"), high.alias("high")),
    )


def covering_cidr(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the smallest CIDR block containing both integer addresses, e.g. ``10.0.4.0/22``."""
    differing_bits = to_column(low).bitwiseXOR(to_column(high))
    host_bits = length(ltrim(F.bin(differing_bits), lit("0")))
    network = to_column(low) - to_column(low) % call_function(
        "shiftleft", expr("1L"), host_bits
    )
    octets = [
        (shiftright(network, shift) % 256).cast("string") for shift in (24, 16, 8, 0)
    ]
    return concat(concat_ws(".", *octets), lit("/"), (32 - host_bits).cast("string"))
