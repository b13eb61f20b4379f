"""Column expressions for parsing and checking landed claim text.

Every function here takes and returns a ``Column`` and is built only from
Spark's built-in expressions, so it stays inside whole-stage code generation
and gives the same answer whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns end in \z, as $ would also match before a final line break.
# Integer text: optional spaces, optional sign, digits, an optional fraction,
# optional spaces.  Group 1 is the integer part that survives truncation.
INT_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"
# A bare fraction such as '.5' or '-.25' truncates to zero.
BARE_FRACTION_TEXT = r"^ *[+-]?\.[0-9]+ *\z"
# Decimal text accepted as a double: optional sign, digits with an optional
# fraction (or a bare fraction), optional spaces around.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# The literal not-a-number marker, any case, spaces around allowed.
NAN_TEXT = r"^ *[Nn][Aa][Nn] *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Parse text as a 32-bit integer, truncating any fraction toward zero.

    ``' 12.9 '`` gives 12, ``'.5'`` gives 0, and anything else (``''``,
    ``'n/a'``, ``'1,204'``, ``'1e2'``, values beyond the int range) gives null.
    """
    c = _col(c)
    whole = F.regexp_extract(c, INT_TEXT, 1)
    return (
        F.when(c.rlike(BARE_FRACTION_TEXT), F.lit(0))
        .otherwise(whole.try_cast(T.IntegerType()))
        .cast(T.IntegerType())
    )


def strip_one_equals(c: Column | str) -> Column:
    """Remove a single leading '=' (spreadsheet export residue)."""
    return F.regexp_replace(_col(c), r"^=", "")


def parse_experience(c: Column | str) -> Column:
    """Years of experience: one leading '=' removed, then :func:`parse_int`."""
    return parse_int(strip_one_equals(c))


def parse_decimal(c: Column | str) -> Column:
    """Parse decimal text as a double; 'NaN' gives NaN, anything else null."""
    c = _col(c)
    return (
        F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(T.DoubleType()))
        .when(c.rlike(NAN_TEXT), F.lit(float("nan")))
        .cast(T.DoubleType())
    )


def unparsable(raw: Column | str, parsed: Column) -> Column:
    """True where a value is present but its parse gives null ('' fails)."""
    return _col(raw).isNotNull() & parsed.isNull()


def upper_case(c: Column | str) -> Column:
    """Full Unicode upper-casing, no trimming."""
    return F.upper(_col(c))


def normalized_key(c: Column | str) -> Column:
    """Upper-cased text with spaces trimmed at both ends, accents kept."""
    return F.upper(F.trim(_col(c)))


def full_name(first: Column | str, last: Column | str, sep: str = " ") -> Column:
    """Join name parts with ``sep``, skipping null parts; '' when all are null."""
    return F.concat_ws(sep, _col(first), _col(last))


def token_count(c: Column | str, sep: str = " ") -> Column:
    """Number of pieces between single separators, empty ones counted; null for null input.

    ``''`` gives 1 and ``'a  b '`` gives 4.  Counting separators keeps this a
    string scan without building the array.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .otherwise(F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1)
        .cast(T.IntegerType())
    )


def is_missing(c: Column | str, data_type: T.DataType) -> Column:
    """Missing-value test by type.

    Null for every type; NaN as well for floating columns; and for text,
    also text that reads as the number NaN ('NaN' in any case, spaces around).
    """
    c = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, T.StringType):
        return c.isNull() | c.rlike(NAN_TEXT)
    return c.isNull()


def luhn_valid_npi(c: Column | str) -> Column:
    """Check digit test of a ten-digit prescriber number.

    The number is prefixed with the issuer code 80840 and checked with the Luhn
    rule.  The prefix always contributes 24 to the digit sum, and of the ten
    digits the 1st, 3rd, 5th, 7th and 9th are the doubled ones.  Expects text of
    exactly ten digits; see :func:`npi_problem` for the full classification.
    """
    c = _col(c)
    terms = []
    for i in range(10):
        d = F.substring(c, i + 1, 1).cast(T.IntegerType())
        if i % 2 == 0:
            doubled = d * 2
            terms.append(F.when(doubled > 9, doubled - 9).otherwise(doubled))
        else:
            terms.append(d)
    total = F.lit(24)
    for t in terms:
        total = total + t
    return (total % 10) == 0


def npi_problem(c: Column | str) -> Column:
    """Why a prescriber number is invalid: 'missing', 'format', 'check_digit'.

    Null when the number is valid.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(~c.rlike(r"^[0-9]{10}\z"), F.lit("format"))
        .when(~luhn_valid_npi(c), F.lit("check_digit"))
    )


def data_year(source_file: Column | str) -> Column:
    """The four-digit data year following 'partd_' in a landed file name."""
    y = F.regexp_extract(_col(source_file), r"partd_([0-9]{4})", 1)
    return F.when(y == "", F.lit(None)).otherwise(y)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast(T.IntegerType())
    )


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def exact_money_sum(c: Column | str) -> Column:
    """Sum of a double money column ignoring null and NaN, 0 when none.

    Summed as a decimal so the total is exact and does not depend on how rows
    are partitioned or ordered, then returned as a double.  Values too large
    for the decimal are summed as doubles and added.
    """
    c = _col(c)
    money = T.DecimalType(38, 10)
    exact = F.when(~F.isnan(c), c.try_cast(money))
    large = F.when(~F.isnan(c) & c.try_cast(money).isNull(), c)
    return F.coalesce(F.sum(exact), F.lit(0).cast(money)).cast(T.DoubleType()) + F.coalesce(F.sum(large), F.lit(0.0))


def row_fingerprint(df_schema: T.StructType, seed: str = "rxlens") -> Column:
    """A 128-bit fingerprint of a whole row, as a struct of two 64-bit hashes.

    Rows that Spark's grouping treats as equal get equal fingerprints: null
    flags are hashed next to each value (so ('a', null) and (null, 'a')
    differ), NaN is one value, and -0.0 is folded into 0.0.  The two hashes
    start from different states, so two different rows collide only with
    negligible probability; counting distinct fingerprints counts distinct
    rows while shuffling 16 bytes per row instead of the row.
    """
    parts: list[Column] = []
    for f in df_schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        parts.extend([c, F.col(f.name).isNull()])
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(seed), *parts).alias("h2"))


def run_timestamp(run_ts=None) -> Column:
    """The run time as a column: the caller's time, else the query start time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast(T.TimestampType())
