"""Test the privacy jobs. The encryption keys are dummy values for testing only."""

import unicodedata
from pathlib import Path

import pytest

from martkit.functions.privacy import decrypt
from martkit.jobs import privacy
from martkit.sources.warehouse import read_table
from tests.support import assert_same_rows

KEY = b"0123456789abcdef"
WRONG_KEY = b"fedcba9876543210"


def mask_reference(text: str | None) -> str | None:
    mask_chars = {"Lu": "X", "Ll": "x", "Nd": "n"}
    return text and "".join(
        mask_chars.get(unicodedata.category(char), char) for char in text
    )


def masked_email(email: str | None) -> str | None:
    if email is None or "@" not in email:
        return mask_reference(email)
    local_part, _, domain = email.rpartition("@")
    return f"{mask_reference(local_part)}@{domain}"


def test_masks_employee_pii_and_encrypts_salaries(spark, awkward_dir, store):
    protected_df = privacy.employee_data_protection(
        spark, awkward_dir, store.root, key=KEY
    )
    expected = [
        (
            row.employee_id,
            mask_reference(row.employee_name),
            masked_email(row.email),
            row.salary,
        )
        for row in read_table(spark, awkward_dir, "employees").collect()
    ]
    assert_same_rows(protected_df.drop("salary_cipher"), expected)
    stored_df = store.table("protected_employees").read()
    assert stored_df.columns == [
        "employee_id",
        "masked_name",
        "masked_email",
        "salary_cipher",
    ]
    assert stored_df.where(decrypt("salary_cipher", WRONG_KEY).isNotNull()).isEmpty()
    output_files = [path for path in Path(store.root).rglob("*") if path.is_file()]
    assert not any(KEY in path.read_bytes() for path in output_files)


def test_persistent_table_requires_explicit_encryption_key(spark, awkward_dir, store):
    with pytest.raises(ValueError, match="needs a key"):
        privacy.employee_data_protection(spark, awkward_dir, store.root)


def test_tokenisation_is_reversible_and_idempotent(spark, awkward_dir, store):
    privacy.location_tokenisation(spark, awkward_dir, store.root)
    tokenised_df = privacy.location_tokenisation(spark, awkward_dir, store.root)
    lookup_df = store.table("restricted/location_tokens").read()
    restored_df = tokenised_df.join(lookup_df, "location_token", "left").select(
        "job_id", "job_location"
    )
    postings_df = read_table(spark, awkward_dir, "job_postings_fact")
    assert_same_rows(restored_df, postings_df.select("job_id", "job_location"))
