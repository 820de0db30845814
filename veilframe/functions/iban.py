"""IBAN arithmetic: fake German IBANs with valid check digits, and validation.

The check digits of a German IBAN with an 18-digit account part ``A`` are
``98 - ((A followed by 131400) mod 97)``; ``131400`` is ``DE00`` with the
letters written as numbers (D=13, E=14).  Because the 24-digit number does
not fit a bigint, the remainder is taken as ``((A mod 97) * 10**6 + 131400)
mod 97``, which is exact and stays in 64-bit arithmetic.

Validation follows the ISO 13616 rule: move the first four characters to the
end, replace each letter by 10..35, and the number mod 97 must equal 1.  The
number can have up to 68 digits, so the remainder is folded digit by digit
with the ``aggregate`` higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GERMAN_SUFFIX = 131400  # "DE00" with D=13, E=14
ACCOUNT_DIGITS = 18


def fake_iban_from_hash(hash_col: Column) -> Column:
    """``DE`` + check digits + 18 account digits taken from ``hash_col``."""
    account = F.pmod(hash_col, F.lit(10**ACCOUNT_DIGITS))
    rem = F.pmod(
        F.pmod(account, F.lit(97)) * F.lit(pow(10, 6, 97)) + F.lit(GERMAN_SUFFIX % 97),
        F.lit(97),
    )
    check = F.lit(98) - rem
    return F.concat(
        F.lit("DE"),
        F.lpad(check.cast("string"), 2, "0"),
        F.lpad(account.cast("string"), ACCOUNT_DIGITS, "0"),
    )


def normalize_iban(col: Column) -> Column:
    """All white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col, "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]", ""))


def iban_mod97(norm: Column) -> Column:
    """Remainder mod 97 of the rearranged IBAN (letters as 10..35)."""
    rearranged = F.concat(F.substring(norm, 5, 1 << 20), F.substring(norm, 1, 4))
    chars = F.split(rearranged, "")

    def step(acc, ch):
        code = F.ascii(ch)
        is_digit = (code >= 48) & (code <= 57)
        value = F.when(is_digit, code - 48).otherwise(code - 55)
        scale = F.when(is_digit, F.lit(10)).otherwise(F.lit(100))
        return F.pmod(acc * scale + value, F.lit(97))

    return F.aggregate(chars, F.lit(0), step)


def iban_is_valid(norm: Column) -> Column:
    """True when ``norm`` has a valid IBAN format and check digits."""
    shape = norm.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$")
    return F.when(shape, iban_mod97(norm) == F.lit(1)).otherwise(F.lit(False))
