"""Tokenise, mask, encrypt and restrict sensitive data."""

from martkit.jobs.privacy.anonymity import reidentification_risk
from martkit.jobs.privacy.protection import (
    employee_data_protection,
    location_tokenisation,
    secured_postings_view,
)

__all__ = [
    "employee_data_protection",
    "location_tokenisation",
    "reidentification_risk",
    "secured_postings_view",
]
