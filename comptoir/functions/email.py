"""Well-formed e-mail address rule.

A practical approximation of an address validator, expressed as one regular
expression so it runs inside Spark's generated code: exactly one ``@``; a
local part of dot-separated atoms made of letters of any script, digits and
the characters ``!#$%&'*+/=?^_`{|}~-``; a domain of at least two dot-separated
labels of ASCII letters, digits and inner hyphens whose last label is
alphabetic; at most 254 characters. Display names, quoted local parts,
internationalised domains and reserved-domain lists are not handled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EMAIL_LENGTH = 254
_ATOM = r"[\p{L}\p{Nd}!#$%&'*+/=?^_`{|}~-]+"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_PATTERN = rf"^{_ATOM}(?:\.{_ATOM})*@(?:{_LABEL}\.)+[A-Za-z]+\z"


def is_well_formed_email(email: Column) -> Column:
    """True for a well-formed address, False otherwise, NULL for NULL."""
    # The length comes first: matching takes a stack that grows with the address.
    return F.when(F.char_length(email) > MAX_EMAIL_LENGTH, False).otherwise(email.rlike(EMAIL_PATTERN))
