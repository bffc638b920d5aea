"""Idempotency check that distinguishes a replayed delivery from a new one with the same name."""

from pyspark.sql import DataFrame

from logloom.operators.integrity import fingerprint, require_equal
from logloom.sources.ledger import Ledger


def is_already_processed(ledger: Ledger, delivery: str, df: DataFrame) -> bool:
    """Return whether ``delivery`` is already committed to the ledger.

    Raises ``IntegrityError`` if its recorded fingerprint does not match ``df``, since skipping it would lose rows.
    """
    entry = ledger.find(delivery)
    if entry and entry.content:
        require_equal(
            f"content of the delivery {delivery}", entry.content, str(fingerprint(df))
        )
    return entry is not None
