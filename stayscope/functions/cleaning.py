"""Column expressions that clean raw listing text into typed values.

Every function here takes and returns a ``Column`` built from Spark's own
SQL functions, so the work stays inside whole-stage code generation and
runs wherever the row lives. None of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the monthly extracts use for "no value". A field that is
# empty or exactly one of these (case-sensitive, untrimmed) is read as NULL.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
SOURCE_MONTH = r"^(\d{2})_(\d{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """NULL when the text is empty or a null token, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_null_or_token(c: Column | str) -> Column:
    """True when the raw text is NULL, empty or a null token."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def normalize_key(c: Column | str) -> Column:
    """Join key form of a name: spaces trimmed at both ends, lower case.

    Tabs and inner spaces stay, so a name with a trailing tab stays distinct.
    """
    return F.lower(F.trim(_col(c)))


def parse_money(c: Column | str) -> Column:
    """Nightly price text such as ``$1,050.00`` as ``decimal(18,2)``.

    Every ``$`` and ``,`` is removed; a number rounds half up to cents and
    anything else (empty, a lone ``$``, words) is NULL.
    """
    # No null token reads as a number, so the cast alone turns them into NULL.
    return _try_cast(F.translate(_col(c), "$,", ""), "decimal(18,2)")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def parse_whole_number(c: Column | str) -> Column:
    """Integer text as ``int``; ``3.0`` reads as 3, a fraction or junk is NULL."""
    # Most texts are plain digits and read as they are. For the rest, eleven digits
    # hold every int, and as many more keep small fractions from being rounded away.
    value = _try_cast(_col(c), "decimal(38,27)")
    return F.coalesce(_try_cast(_col(c), "int"), F.when(value == F.floor(value), _try_cast(value, "int")))


def parse_cents(c: Column | str) -> Column:
    """Numeric text rounded half up to cents, ``decimal(18,2)``; junk is NULL."""
    return _try_cast(_col(c), "decimal(18,2)")


def parse_scrape_date(c: Column | str) -> Column:
    """Scrape date text as a ``date``.

    The first format that matches the whole text and names a real calendar
    date wins: ``yyyy-MM-dd``, then ``yyyy-MM-dd HH:mm:ss`` (date part kept),
    then day-first ``d/M/yyyy``. Anything else, ``31/02/2020`` included, is
    NULL.
    """
    # Null tokens match none of the patterns, so they come out NULL too.
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(ISO_TIMESTAMP), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))),
        F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy")),
    )


def source_month(c: Column | str) -> Column:
    """First day of the month named by ``MM_YYYY`` at the start of a file's base name.

    ``listings/05_2020_r2.csv`` gives 2020-05-01.
    """
    base = F.substring_index(_col(c), "/", -1)
    month = F.substring(base, 1, 2).try_cast("int")
    year = F.substring(base, 4, 4).try_cast("int")
    named = base.rlike(SOURCE_MONTH) & month.between(1, 12) & (year >= 1)
    return F.when(named, F.make_date(year, month, F.lit(1)))


def is_active(c: Column | str) -> Column:
    """A listing is active only when the flag is exactly ``t``; NULL is inactive."""
    return _col(c).eqNullSafe(F.lit("t"))


def strip_code_prefix(c: Column | str) -> Column:
    """Area code text such as ``LGA10050`` (or ``10050``) as an ``int``."""
    return _try_cast(F.replace(_col(c).cast("string"), F.lit("LGA"), F.lit("")), "int")


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double, NULL when dividing by 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
