"""Text expressions shared by the import, flat-file and cleaning operators.

Everything here is a JVM-side `Column` expression except :func:`nfkc`, which needs
Python's Unicode tables and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The characters Python's str.isspace() accepts, as one regex class usable by Java
# and RE2: tab..CR, the four information separators, space, NEL, NBSP, OGHAM SPACE,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NNBSP, MMSP, IDEOGRAPHIC SPACE.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The same characters one by one.
WS_LETTERS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Plain decimal and integer texts (ASCII digits only).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
FINITE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as Python's str.strip())."""
    text = col(c)
    visible = lambda letter: (letter >= "!") & (letter < "\x7f")
    # Most texts start and end with a visible ASCII character; looking for that is far cheaper than trimming.
    return F.when(visible(text) & visible(F.substring(text, -1, 1)), text).otherwise(F.btrim(text, F.lit(WS_LETTERS)))


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse inner white-space runs to one space (as ' '.join(s.split()))."""
    return F.regexp_replace(strip_ws(c), rf"{WS}+", " ")


def blank_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip_currency(c: Column | str) -> Column:
    """Drop thousands separators and the dollar and rupee signs, then trim."""
    return strip_ws(F.translate(col(c), ",$₹", ""))


def parse_decimal(text: Column, precision: int = 38, scale: int = 6) -> Column:
    """A plain decimal text as a decimal, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_integer(text: Column) -> Column:
    """An optionally signed run of digits as a bigint, else null."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """A finite number text (exponent allowed) as a double, else null."""
    number = text.try_cast("double")
    return F.when(text.rlike(FINITE_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written yyyy-mm-dd, else null."""
    return F.when((F.octet_length(text) == 10) & text.rlike(ISO_DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """An ISO date with an optional time as a timestamp, in UTC unless it names an offset; else null."""
    full = F.when(text.rlike(ISO_DATE), F.concat(text, F.lit("T00:00:00"))).otherwise(
        F.regexp_replace(text, r"([T ][0-9]{2}:[0-9]{2})(?=$|Z|[+-])", "$1:00")
    )
    zoned = F.when(full.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(full.rlike(ISO_TIME), zoned.try_cast("timestamp"))


def parse_money(text: Column) -> Column:
    """The amount in a text with currency signs, separators or unit names around it, else null."""
    return parse_decimal(F.regexp_replace(text, r"[^0-9.\-]", ""))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that follows a non-letter and lower-case the rest.

    `o'neil acme-corp 3m` becomes `O'Neil Acme-Corp 3M`; unlike `initcap`, any
    non-letter starts a new word. Marks that belong to the letter before them don't.
    """
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}[\p{L}\p{M}]*|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(
                F.substring(F.upper(F.substring(r, 1, 1)), 1, 1),
                F.lower(F.concat(F.substring(F.upper(F.substring(r, 1, 1)), 2, 9), F.substring(r, 2, 1 << 30))),
            ),
        ).otherwise(r),
    )
    return F.when(col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


@pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalization (full-width letters and spaces become ASCII)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def canonical_phone(c: Column | str) -> Column:
    """`+1` and ten digits, or `+` and 11 to 15 digits; any other count is null."""
    d = digits_only(c)
    n = F.length(d)
    return (
        F.when(col(c).isNull(), F.lit(None).cast("string"))
        .when(n == 10, F.concat(F.lit("+1"), d))
        .when((n >= 11) & (n <= 15), F.concat(F.lit("+"), d))
    )


def canonical_email(c: Column | str) -> Column:
    return F.lower(strip_ws(c))
