"""Keyed tokens that stand for identifiers in released data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64  # of SHA-256


def keyed_token(value: Column, secret: str, kind: str) -> Column:
    """HMAC-SHA-256 of `<kind>:<value>` under a secret, in hex; null for null.

    Equal values have equal tokens under one secret, and nobody without it can compute a value's
    token. The kind keeps equal identifiers of different things apart. The query's plan holds the
    padded key, so plans and event logs of such queries must stay as private as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
