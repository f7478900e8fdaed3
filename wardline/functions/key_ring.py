"""Encryption under named keys, so that a table can hold values of several keys and move from one to the next.

Each value lies beside the name of its key and is bound to its row: the row's
ids are authenticated with it, and a value copied to another row cannot be read
there.  As in ``crypto``, keys enter a query as data and never show in plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .crypto import MissingKeyError, key_bytes, to_bytes


class KeyRing:
    """Named AES keys for the columns of one session."""

    def __init__(self, spark: SparkSession, keys: Mapping[str, bytes | str]) -> None:
        self.names = sorted(keys)
        named = {name: bytearray(key_bytes(key)) for name, key in keys.items()}
        self._keys = spark.createDataFrame([(named,)], "keys map<string, binary>").scalar()

    def require(self, stored: DataFrame, key_name: str) -> None:
        """Fail if ``stored`` names a key in column ``key_name`` that is not on the ring."""
        unknown = stored.filter(F.col(key_name).isNotNull() & ~F.col(key_name).isin(self.names)).select(key_name).first()
        if unknown:
            raise MissingKeyError(f"no key named {unknown[0]} was given")

    def encrypt(self, text: Column, key_name: Column, row_ids: Sequence[str]) -> Column:
        """``text`` as AES-GCM ciphertext that only a row with the same ``row_ids`` can read; NULL stays NULL."""
        return F.aes_encrypt(to_bytes(text), self._keys[key_name], F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), _bound_to(row_ids))

    def decrypt(self, value: Column, key_name: Column, row_ids: Sequence[str]) -> Column:
        """The text of a value, or NULL if its key or row is another or it is damaged."""
        return F.try_aes_decrypt(value, self._keys[key_name], F.lit("GCM"), F.lit("DEFAULT"), _bound_to(row_ids)).cast("string")


def _bound_to(row_ids: Sequence[str]) -> Column:
    return F.to_json(F.struct(*row_ids)).cast("binary")
