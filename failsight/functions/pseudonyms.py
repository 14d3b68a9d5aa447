"""Keyed pseudonyms for addresses and names.

Everything rests on HMAC-SHA-256, so a pseudonym can't be computed or checked
without the secret. IPv4 addresses stay addresses, and two of them share their
first numbers exactly if their pseudonyms do: each number is replaced by a
permutation of 0 to 255 that depends on the secret and the numbers before it.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failsight.functions.addresses import is_ipv4

_BLOCK = 64  # bytes that SHA-256 takes in at once
_NETWORKS = 100_000  # whose pseudonyms a task remembers


def hmac_sha256(secret: str, text: Column) -> Column:
    """The HMAC-SHA-256 of ``text`` in UTF-8, as lowercase hex."""
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"the secret has more than {_BLOCK} bytes")
    inner, outer = (bytes(b ^ pad for b in key.ljust(_BLOCK, b"\0")) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), text.cast("binary")), 256))), 256)


def ipv4_pseudonym(secret: str, address: Column) -> Column:
    """Another IPv4 address for each well-formed one in ``address``; null stays null."""
    key, values = secret.encode(), bytes.maketrans(b"0123456789abcdef", bytes(range(16)))

    def hide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        @lru_cache(_NETWORKS)
        def network(name: str) -> tuple[str, bytes]:
            """The pseudonym of an address's first numbers, and 64 digits that permute the next one."""
            place = name.count(".") + 1 if name else 0
            digits = hmac.new(key, f"ipv4/{place}/{name}".encode(), "sha256").hexdigest()
            return hidden(name) + "." if name else "", digits.encode().translate(values)

        def hidden(numbers: str) -> str:
            before, _, number = numbers.rpartition(".")
            start, digits = network(before)
            # A Feistel network: in each of four rounds one half of the byte picks one of 16 digits, which
            # changes the other half. That can be undone, so no two numbers meet.
            left, right = divmod(int(number), 16)
            for turn in range(4):
                left, right = right, left ^ digits[16 * turn + right]
            return start + str(left | right << 4)

        for batch in batches:
            yield batch.map(hidden, na_action="ignore")

    return F.pandas_udf(hide, "string")(address)


def with_address_pseudonyms(df: DataFrame, secret: str, *columns: str) -> DataFrame:
    """``df`` with the addresses in ``columns`` replaced; equal addresses are equal in all columns.

    Well-formed IPv4 addresses become such addresses, any other text becomes
    ``host-`` and 32 hex digits, and null stays null.
    """
    def pseudonym(column: str) -> Column:
        other = F.concat(F.lit("host-"), F.left(hmac_sha256(secret, F.concat(F.lit("host/"), column)), F.lit(32)))
        return F.when(is_ipv4(column), ipv4_pseudonym(secret, F.when(is_ipv4(column), F.col(column)))).otherwise(other)

    return df.withColumns({c: pseudonym(c) for c in columns})


def name_pseudonym(secret: str, name: str) -> Column:
    """``user-`` and 32 hex digits for each text in column ``name``, exactly as it is written; null stays null."""
    return F.concat(F.lit("user-"), F.left(hmac_sha256(secret, F.concat(F.lit("user/"), name)), F.lit(32)))
