"""Fast paths for extracting multiple fields from a log line.

Running one regex per field over the full line dominates the cost of any job on raw logs. Splitting on
the first two quotes is much cheaper and locates the request, status and size in a well-formed line.
Other lines fall back to a full-line search, so results always match those of the field patterns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    split,
    substring_index,
    when,
)

from logloom.functions.columns import ColumnOrName
from logloom.functions.fields import extract_request

_THREE_TOKEN_PATTERN = r"^[!-~]+ [!-~]+ [!-~]+\z"


def split_on_quotes(line: ColumnOrName) -> Column:
    """Split the line on its first two double quotes into at most three parts."""
    return split(line, '"', 3)


def extract_response_text(line: ColumnOrName, parts: ColumnOrName) -> Column:
    """Return the text to search for the status and size.

    It starts at the second quote if no whitespace follows the first; otherwise it is the full line.
    """
    from_second_quote = concat(lit('"'), get(parts, 2))
    return coalesce(when(get(parts, 1) >= "!", from_second_quote), line)


def extract_request_fields(line: ColumnOrName, parts: ColumnOrName) -> list[Column]:
    """Extract the same fields as ``extract_request``, validating a three-token request once and splitting it."""
    prefix, request, suffix = (get(parts, index) for index in range(3))
    is_well_formed = (
        prefix.endswith("] ")
        & suffix.startswith(" ")
        & request.rlike(_THREE_TOKEN_PATTERN)
    )
    tokens = [
        substring_index(substring_index(request, " ", count), " ", -1)
        for count in (1, 2, 3)
    ]
    return [
        when(is_well_formed, token).otherwise(fallback)
        for token, fallback in zip(tokens, extract_request(line), strict=True)
    ]
