"""A sales fact that shows which sales were paid with the same card, but no card number.

The token of a card is its number's keyed hash (HMAC-SHA256, RFC 2104). Card numbers
are few enough to try them all, so a plain hash would not hide them; without the key
nobody can compute a token to compare with.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.text import WHITESPACE
from starload.plans.facts import loaded_star
from starload.plans.load_sql import FULL_LOAD_CTES

#: The setting that holds the key. Spark hides settings whose names contain "secret" in its logs.
SECRET_SETTING = "spark.starload.card.secret"
_BLOCK = 64


def keyed_hash(c: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column as lowercase hex, NULL for NULL; evaluated by Spark alone."""
    key = (secret if len(secret) <= _BLOCK else hashlib.sha256(secret).digest()).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(c) if isinstance(c, str) else c).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def card_token(c: Column | str, secret: bytes) -> Column:
    """The token of a card number, whatever white space it is written with; NULL if nothing is left of it."""
    number = F.regexp_replace(c, f"{WHITESPACE}+", "")
    return keyed_hash(F.when(number != "", number), secret)


def fact_without_card_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded fact with ``card_token`` in place of ``credit_card``.

    The key is read from ``SECRET_SETTING``. Without it each load draws a key of
    its own and forgets it, so tokens only compare within that load.
    """
    secret = spark.conf.get(SECRET_SETTING, None)
    token = card_token("credit_card", secret.encode() if secret else secrets.token_bytes(32))
    fact = loaded_star(spark, folder, "card-tokens", token).table("fact_sales")
    names = {"credit_card": "card_token"}
    return fact.select(*[F.col(c).alias(names.get(c, c)) for c in schemas.FACT_COLUMNS])


# DuckDB statement of the same fact with the card numbers themselves, used by the tests.
FACT_WITH_CARD_NUMBERS_SQL = "WITH " + FULL_LOAD_CTES + " SELECT * FROM f_fact"
