"""Column expressions that extract the fields of a Common Log Format line.

    host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD URI PROTOCOL" status bytes

Each field is the first match of its own regex, so a malformed field does not affect the others.
Unmatched fields are '' for strings and null for numbers; a null line yields null. Values are not
trimmed, decoded or case-folded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

from logloom.functions.columns import ColumnOrName

# Field patterns in Java regex syntax. The host's atomic group keeps matching linear on a long dotted
# line without whitespace. \z matches only at end of input, whereas $ also matches before a line break.
PATTERNS = {
    "host": r"^(?>(\S+\.\S{2,}))\s",
    "timestamp": r"\[(\d{2}/[A-Za-z]{3}/\d{4}(?::\d{2}){3} [+-]\d{4})\]",
    "request": r'\]\s"(\S+)\s(\S+)(?:\s+(\S*))?"(?:\s|\z)',
    "status": r'"\s(\d{3})\s',
    "content_size": r'"\s\d{3}\s(\d+)(?:\s|\z)',
}

HOST_RULES = {"dotted": PATTERNS["host"], "any": r"^(\S++)\s"}


def extract_host(line: ColumnOrName, rule: str = "dotted") -> Column:
    """Extract the first token. ``'dotted'`` requires a dotted hostname or IP address; ``'any'`` does not."""
    if rule not in HOST_RULES:
        raise ValueError(f"rule must be one of {sorted(HOST_RULES)}, not {rule!r}")
    return regexp_extract(line, HOST_RULES[rule], 1).alias("host")


def extract_timestamp(line: ColumnOrName) -> Column:
    """Extract the bracketed timestamp string with its UTC offset. Only the format is validated."""
    return regexp_extract(line, PATTERNS["timestamp"], 1).alias("timestamp")


def extract_request(line: ColumnOrName) -> list[Column]:
    """Extract the method, endpoint and protocol.

    A two-token request has '' as its protocol. With one or four tokens, all three fields are ''.
    """
    return [
        regexp_extract(line, PATTERNS["request"], group).alias(name)
        for group, name in enumerate(("method", "endpoint", "protocol"), start=1)
    ]


def extract_status(line: ColumnOrName) -> Column:
    """Extract the three-digit status code after the request's closing quote, without a range check."""
    return _extract_number(line, PATTERNS["status"], "int").alias("status")


def extract_content_size(line: ColumnOrName) -> Column:
    """Extract the response size in bytes, or null if it is '-', missing or too large for a bigint."""
    return _extract_number(line, PATTERNS["content_size"], "bigint").alias(
        "content_size"
    )


def _extract_number(line: ColumnOrName, pattern: str, dtype: str) -> Column:
    # Convert non-matches to null first, since a failed cast throws and catches an exception in the JVM.
    return nullif(regexp_extract(line, pattern, 1), lit("")).try_cast(dtype)
