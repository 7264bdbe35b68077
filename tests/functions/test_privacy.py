"""Tests for tokenization, masking and encryption. The emails, salt and keys are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from martkit.functions import privacy
from tests.support import evaluate

KEY = b"k" * 32


def test_tokens_are_salted_hashes(spark):
    expected = [
        hashlib.sha256(f"{text}pepper".encode()).hexdigest() for text in ("Åre", "")
    ]
    assert evaluate(spark, privacy.token("x", "pepper"), ["Åre", "", None]) == [
        *expected,
        None,
    ]


def test_emails_are_masked_up_to_last_at_sign(spark):
    emails = ["Zoë.1@a@Example.test", "𝐀b٣-c", "", None]
    expected = ["Xxx.n@x@Example.test", "Xxn-x", "", None]
    assert evaluate(spark, privacy.mask_email("x"), emails) == expected


def test_integer_encryption_is_nondeterministic_and_fixed_length(spark):
    values = [5, 5, -(2**63)]
    encrypted_col = privacy.encrypt_integer("x", KEY)
    ciphertexts = evaluate(spark, F.hex(encrypted_col), values, "bigint")
    assert len(set(ciphertexts)) == 3 and len({len(text) for text in ciphertexts}) == 1
    assert (
        evaluate(spark, privacy.decrypt(encrypted_col, KEY, "bigint"), values, "bigint")
        == values
    )


def test_encrypt_rejects_invalid_key_length():
    with pytest.raises(ValueError, match="AES key"):
        privacy.encrypt("x", b"short")
