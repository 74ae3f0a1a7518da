"""Rules 1 and 2: transactions made with invalid documents.

Both are predicates on a transaction joined to its cardholder. The operation type and result are
ignored, and a document is still valid on its expiry date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.functions.times import is_expired


def is_expired_passport() -> Column:
    """Return whether the client's passport expired before the transaction date."""
    return is_expired("passport_valid_to")


def is_bad_passport() -> Column:
    """Return whether the passport is expired or blacklisted. Blacklisting applies retroactively."""
    return F.expr("coalesce(blacklisted, false)") | is_expired_passport()


def is_expired_account() -> Column:
    """Return whether the account's contract expired before the transaction date."""
    return is_expired("valid_to")
