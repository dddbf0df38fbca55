"""Column expressions for splitting feed lines and parsing their amounts and dates.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace accepted around an amount: ASCII space, tab, newline, vertical tab, form feed, return.
_WS = r"[ \t\n\x0B\f\r]"

# Number grammar of the sales feed: optional sign, digits with single underscores between
# digits, optional point and fraction, optional exponent; or inf / infinity / nan in any case.
# Digit groups repeat possessively, so a number of any length is matched without recursion.
AMOUNT_PATTERN = (
    r"(?i)^" + _WS + r"*[+-]?("
    r"((\d++(_\d++)*+)?\.\d++(_\d++)*+|\d++(_\d++)*+\.?)(e[+-]?\d++(_\d++)*+)?"
    r"|inf(inity)?|nan)" + _WS + r"*\z"
)

# Status date layout: yyyy-M-dTH:m:sZ with 1 or 2 digit fields, 'T'/'t' and 'Z'/'z', year not 0000.
# Patterns end in \z, not $, so a trailing line terminator is not accepted.
DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2})[Zz]\z"


def split_fields(line: Column | str) -> Column:
    """Split at every comma; quotes are not special and trailing empty fields are kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field access that yields NULL instead of failing on short arrays."""
    return F.get(fields, index)


def first_field(line: Column | str) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(F.col(line) if isinstance(line, str) else line, ",", 1)


def parse_amount(text: Column) -> Column:
    """Parse an amount with the feed's number grammar; NULL when the text is not a number.

    Values are the nearest double: '-0' gives -0.0, underflow 0.0, overflow infinity.
    Non-ASCII digits or spaces make the text not a number. Once the grammar guard has
    passed, Spark's own cast handles the surrounding ASCII whitespace and the inf/nan
    spellings; only digit-group underscores and a sign in front of nan are removed first.
    The text is referenced twice, so the expression stays small wherever the optimizer
    inlines it.
    """
    cleaned = F.regexp_replace(text, r"_|[+-](?=[nN][aA][nN])", "")
    return F.when(text.rlike(AMOUNT_PATTERN), cleaned.try_cast("double"))


# The accepted layout, rewritten to 'yyyy-M-d H:m:s' (Spark's cast takes one or two digit
# fields); any other text becomes '-- ::', which is not a time.
_CANONICAL = r"^(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2})[Zz]\z|^[\s\S]*\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a status date as a zoneless UTC time; NULL for any other layout or an impossible date.

    One regular-expression pass rewrites the accepted layout to the form the cast reads, and
    the cast rejects impossible calendar dates and times. The text is referenced once.
    """
    return F.regexp_replace(text, _CANONICAL, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")


def drop_date(file_name: Column, prefix: str) -> Column:
    """The YYYY-MM-DD path segment that follows ``prefix`` in a feed file path, as a date."""
    segment = F.regexp_extract(file_name, prefix + r"(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(segment != "", segment).try_cast("date")


def path_date(file_name: Column) -> Column:
    """A feed file's drop date: the path segment after the first slash, if that is a real date YYYY-MM-DD."""
    segment = F.get(F.split(file_name, "/", 3), 1)
    return F.when(segment.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), segment).try_cast("date")
