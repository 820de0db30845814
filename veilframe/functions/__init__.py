"""Column builders: hashing, folding, salary parsing, IBAN arithmetic, text normalization."""

from veilframe.functions.fold import fold_ascii
from veilframe.functions.hashing import keyed_hash
from veilframe.functions.iban import fake_iban_from_hash, iban_is_valid, normalize_iban
from veilframe.functions.salary import parse_amount, salary_band

__all__ = [
    "fold_ascii",
    "keyed_hash",
    "fake_iban_from_hash",
    "iban_is_valid",
    "normalize_iban",
    "parse_amount",
    "salary_band",
]
