"""Tokenization, masking and encryption of PII."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    concat,
    left,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    sha2,
    try_aes_decrypt,
)

from martkit.functions.columns import ColumnOrName, to_column

_HASH_FUNCTIONS = {"sha256": lambda text: sha2(text, 256), "md5": md5}

# Mask characters for Unicode uppercase letters, lowercase letters and digits.
_MASKS = {r"\p{Lu}": "X", r"\p{Ll}": "x", r"\p{Nd}": "n"}

_AES_KEY_SIZES = (16, 24, 32)


def token(value: ColumnOrName, salt: str, algorithm: str = "sha256") -> Column:
    """Return a salted hash. Tokens are deterministic, so joins and counts still work."""
    return _HASH_FUNCTIONS[algorithm](concat(value, lit(salt)))


def mask_text(text: ColumnOrName) -> Column:
    """Mask letters and digits while preserving the format.

    Spark's ``mask`` would leave letters outside the Basic Multilingual Plane unmasked.
    """
    for pattern, replacement in _MASKS.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def mask_email(email: ColumnOrName) -> Column:
    """Mask an email address up to its last '@', or the entire string if there is no '@'."""
    domain = regexp_extract(email, r"@[^@]*\z", 0)
    return concat(mask_text(left(email, length(email) - length(domain))), domain)


def encrypt(value: ColumnOrName, key: bytes) -> Column:
    """Encrypt with AES-GCM and a random nonce, so equal values produce different ciphertexts.

    The key is embedded in the query plan, so plans and event logs must be protected like keys.
    """
    if len(key) not in _AES_KEY_SIZES:
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    return aes_encrypt(to_column(value).cast("string"), lit(key))


def encrypt_integer(value: ColumnOrName, key: bytes) -> Column:
    """Encrypt an integer padded to a fixed width, so ciphertext length does not leak magnitude."""
    return encrypt(lpad(to_column(value).cast("string"), 20, " "), key)


def decrypt(ciphertext: ColumnOrName, key: bytes, data_type: str = "string") -> Column:
    """Decrypt and cast to ``data_type``, returning null for a wrong key or tampered ciphertext."""
    return try_aes_decrypt(ciphertext, lit(key)).cast("string").cast(data_type)
