"""Column expressions that read numbers, years and age spans out of free text.

All of them are built-in Spark expressions (regex, trim, try_cast), so they
run inside whole-stage code generation and never fail a job on junk input:
unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Words such as NaN or Infinity and
# suffixed forms such as '12d' are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A plain decimal without exponent, for counts.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A year is four consecutive ASCII digits.
YEAR_PATTERN = r"([0-9]{4})"
YEAR_AT_END_PATTERN = r"([0-9]{4})\z"

# An age span: a number, optional white space, the lower-case word 'to',
# optional white space, a number; a number may carry white space around its
# decimal point ('5 .5').
AGE_NUMBER = r"[0-9]+(?:\s*\.\s*[0-9]+)?"
AGE_SPAN_PATTERN = rf"({AGE_NUMBER})\s*to\s*({AGE_NUMBER})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def read_number(c) -> Column:
    """Trimmed text read as a double; NULL when it is not a plain number."""
    text = strip(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def read_truncated_int(c) -> Column:
    """Trimmed text read as a number and truncated toward zero to an int."""
    return read_number(c).try_cast("int")


def read_count(c) -> Column:
    """Count text to a 64-bit integer: every comma removed, surrounding white
    space allowed, fraction truncated toward zero; NULL when unreadable or out
    of range."""
    text = strip(F.regexp_replace(_col(c), ",", ""))
    return F.when(text.rlike(DECIMAL_PATTERN),
                  text.try_cast("decimal(38,18)").try_cast("bigint"))


def first_year(c) -> Column:
    """The first four-digit year in the text, NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(c), YEAR_PATTERN, 1), F.lit("")).try_cast("int")


def last_year(c) -> Column:
    """The year that ends the text if it ends in one, else the last year
    anywhere in it; NULL when there is none."""
    at_end = F.nullif(F.regexp_extract(_col(c), YEAR_AT_END_PATTERN, 1), F.lit(""))
    anywhere = F.try_element_at(F.regexp_extract_all(_col(c), F.lit(YEAR_PATTERN), 1), F.lit(-1))
    return F.coalesce(at_end, anywhere).try_cast("int")


def _age_bound(c, group: int) -> Column:
    raw = F.regexp_extract(_col(c), AGE_SPAN_PATTERN, group)
    return F.nullif(F.regexp_replace(raw, r"\s+", ""), F.lit("")).try_cast("double")


def youngest_age(c) -> Column:
    """Lower bound of the first 'N to M' span; NULL with no span."""
    return _age_bound(c, 1)


def oldest_age(c) -> Column:
    """Upper bound of the first 'N to M' span; NULL with no span."""
    return _age_bound(c, 2)


def single_age(c) -> Column:
    """The age of a text that is one age number and nothing else; NULL otherwise."""
    alone = F.regexp_extract(strip(c), rf"^({AGE_NUMBER})\z", 1)
    return F.nullif(F.regexp_replace(alone, r"\s+", ""), F.lit("")).try_cast("double")


def split_trimmed(c, sep: str = ",") -> Column:
    """Split text at a literal separator, trim each part and drop empty parts."""
    parts = F.transform(F.split(_col(c), _regex_literal(sep)), strip)
    return F.filter(parts, lambda p: p != F.lit(""))


_END_OF_JSON = "<end of text>"


def is_json(c, opening: str) -> Column:
    """True when the whole text is one JSON value that starts with ``opening``
    (``{`` for an object, ``[`` for an array); false for NULL.

    Spark's JSON functions stop at the end of the first value. So the text is
    read as one element of an array with a mark behind it: anything else that
    follows the value breaks the array or adds elements to it. What follows the
    first element is compared at once, so that the text is parsed only once."""
    wrapped = F.concat(F.lit("["), _col(c), F.lit(f',"{_END_OF_JSON}"]'))
    parts = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.slice(parts, 2, 2) == F.array(F.lit(_END_OF_JSON))
    return F.coalesce(whole & F.ltrim(_col(c), F.lit(" \t\r\n")).startswith(opening), F.lit(False))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
