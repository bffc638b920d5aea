"""Exports with pre-write validation and round-trip verification."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.operators.integrity import Fingerprint, fingerprint, require_equal
from logloom.sources.exports import read_back, write_export
from logloom.sources.files import Files

logger = logging.getLogger(__name__)


def export_verified(
    df: DataFrame,
    path: str,
    fmt: str,
    overwrite: bool = False,
    expected_columns: Sequence[str] | None = None,
    expected_rows: int | None = None,
    original: Fingerprint | None = None,
) -> DataFrame:
    """Write ``df`` as ``'json'`` or ``'csv'``, then read the export back, verify that it matches and return it.

    An existing path raises ``FileExistsError`` and is left untouched unless ``overwrite`` is set.
    Unexpected columns or row counts raise ``IntegrityError`` before anything is written. Verification
    compares fingerprints, which takes one scan of each side and no shuffle. Pass a precomputed
    fingerprint as ``original`` to skip the scan of ``df``.
    """
    if not overwrite and Files(df.sparkSession).exists(path):
        raise FileExistsError(path)
    if expected_columns is not None:
        require_equal("columns to export", list(expected_columns), df.columns)
    original = original or fingerprint(df)
    if expected_rows is not None:
        require_equal("rows to export", expected_rows, original.rows)

    logger.info("exporting %d rows of %s to %s", original.rows, df.columns, path)
    write_export(df, path, fmt, "overwrite" if overwrite else "errorifexists")
    exported = read_back(df.sparkSession, path, fmt, df.schema)
    require_equal(f"export at {path}", original, fingerprint(exported))
    return exported
