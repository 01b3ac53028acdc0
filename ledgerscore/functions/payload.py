"""Reading the semi-structured action payload.

The payload is JSON text.  It is parsed once into a VARIANT, which keeps three
cases apart that a struct or a string column would merge: a missing key, a key
holding JSON null, and a payload that is not an object at all (null, an array,
a scalar or a JSON string that itself holds JSON).

Amount rules: a string or number is read as a decimal number.  Surrounding
whitespace, a sign, a decimal point and an exponent are allowed; ``inf`` or
``infinity`` in any case, optionally signed, give infinity.  Everything else
(NaN, empty text, thousands separators, hex, suffixes such as ``1d``, booleans,
nested values, a missing key, a null or non-object payload) gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, with
# surrounding whitespace; group 1 is the number itself.
DECIMAL_NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Signed or unsigned inf / infinity, any letter case; group 1 is the sign.
INFINITY_PATTERN = r"^\s*([+-]?)(?i:inf|infinity)\s*$"
# Token used when the payload carries no asset symbol key.
UNKNOWN_TOKEN = "UNKNOWN"


def parse_payload(text: Column) -> Column:
    """JSON text to VARIANT; malformed text gives SQL NULL instead of failing."""
    return F.try_parse_json(text)


def payload_is_object(text: Column, variant: Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object."""
    return variant.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def _field(variant: Column, key: str, as_type: str) -> Column:
    return F.try_variant_get(variant, f"$.{key}", as_type)


def payload_has_amount(variant: Column) -> Column:
    """True when the payload is an object whose ``amount`` key is present and not null."""
    value = _field(variant, "amount", "variant")
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(True))


def amount_from_text(text: Column) -> Column:
    """Decimal text to double with the amount rules above; never null."""
    number = F.regexp_extract(text, DECIMAL_NUMBER_PATTERN, 1)
    negative = F.when(number.startswith("-") | text.rlike(r"^\s*-"), F.lit(float("-inf")))
    signed_infinity = negative.otherwise(F.lit(float("inf")))
    # A decimal beyond double range fails the cast and reads as infinity with its sign.
    return (
        F.when(text.isNull(), F.lit(0.0))
        .when(number != "", F.coalesce(number.try_cast("double"), signed_infinity))
        .when(text.rlike(INFINITY_PATTERN), signed_infinity)
        .otherwise(F.lit(0.0))
    )


def payload_token(variant: Column) -> Column:
    """The payload's ``assetSymbol``: its value when the key exists (JSON null
    stays null), otherwise ``UNKNOWN``."""
    present = _field(variant, "assetSymbol", "variant").isNotNull()
    return F.when(present, _field(variant, "assetSymbol", "string")).otherwise(F.lit(UNKNOWN_TOKEN))
