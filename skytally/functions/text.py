"""String expressions for location names. Names are never trimmed, case-folded or normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four separator control characters that Python's str.strip also treats as whitespace.
_BLANK_PATTERN = r"\A[\p{IsWhite_Space}\x1c-\x1f]*\z"
_DISTRICT_SEPARATOR = " - "


def is_blank(name: Column) -> Column:
    return name.isNull() | name.rlike(_BLANK_PATTERN)


def extract_city(name: Column | str) -> Column:
    """Extract the city from a 'City - District' name. Other names are returned unchanged."""
    return F.substring_index(name, _DISTRICT_SEPARATOR, 1)
