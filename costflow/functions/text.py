"""Text cleaning that matches spreadsheet users' expectations.

Spark's ``trim`` removes only ASCII spaces; uploaded cells also carry tabs and the
ideographic space U+3000, so trimming uses a Unicode-aware regular expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the first to the last character that is no Unicode white space (Java regex in Unicode mode).
_INNER_TEXT = r"(?Us)\S(?:.*\S)?"

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def utrim(c) -> Column:
    """Strip leading and trailing Unicode white space (tabs and U+3000 included)."""
    return F.regexp_extract(_col(c), _INNER_TEXT, 0)


def clean_cell(c) -> Column:
    """Trimmed text, with empty text as NULL.

    ``nullif`` names the trimmed text once. Naming it twice for each of many cells makes the code that Spark
    generates for a row so long that the JVM only interprets it.
    """
    return F.nullif(utrim(c), F.lit(""))


def parse_plain_decimal(c) -> Column:
    """Trim a cell and parse it as a plain decimal; anything else becomes NULL."""
    return plain_decimal(utrim(c))


def plain_decimal(c) -> Column:
    """Parse a cell that is trimmed already as a plain decimal; anything else becomes NULL."""
    t = _col(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def blank(c) -> Column:
    """True when a text value is NULL or empty."""
    c = _col(c)
    return c.isNull() | (c == "")


def name_or(name, fallback) -> Column:
    """``name`` unless it is NULL or empty, else ``fallback``."""
    name = _col(name)
    return F.when(blank(name), _col(fallback)).otherwise(name)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
