"""Column -> Column functions.

``lenient_int`` and ``decimal_comma`` reproduce the lenient (non-ANSI) string
casts that the registry's refined layer has always used, without depending on
``spark.sql.ansi.enabled``: junk becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters a lenient numeric reading ignores around the value: codes 0-32 and 127.
_PAD = r"[\x00-\x20\x7f]*"
# sign, integer digits, optional fraction; at least a digit or the point must follow the sign.
LENIENT_INT_PATTERN = _PAD + r"([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?" + _PAD
# plain decimal or scientific number with an optional Java-style 'd'/'f' suffix.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: ColumnOrName) -> Column:
    """Read a code as a 32-bit integer the lenient way.

    Surrounding characters with codes 0-32 or 127 are ignored; the rest must be
    an optional sign, digits and an optional fraction, which is dropped toward
    zero (``'3.9'`` -> 3, ``'-3.9'`` -> -3, ``'.5'`` -> 0).  Anything else,
    including overflow and the empty string, is NULL.
    """
    c = _col(c)
    pattern = "^" + LENIENT_INT_PATTERN + r"\z"
    digits = F.concat(F.regexp_extract(c, pattern, 1), F.lit("0"), F.regexp_extract(c, pattern, 2))
    return F.when(c.rlike(pattern), digits.try_cast("int")).cast("int")


def decimal_comma(c: ColumnOrName) -> Column:
    """Read a number written with a decimal comma as a double.

    Every ``,`` becomes ``.``; surrounding characters with codes 0-32 are
    ignored.  Thousands separators are not understood, so ``'1.000,50'`` is
    NULL.  ``NaN``, ``inf`` and ``Infinity`` are read in any case and sign.
    """
    c = _col(c)
    s = F.regexp_replace(F.translate(c, ",", "."), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    low = F.lower(s)
    return (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(s.rlike("^" + DECIMAL_PATTERN + r"\z"),
              F.regexp_replace(s, "[dDfF]$", "").try_cast("double"))
        .cast("double")
    )


def numeric_code_equals(c: ColumnOrName, n: int = 3) -> Column:
    """True exactly when the lenient integer reading of ``c`` equals ``n``; never NULL."""
    return F.coalesce(lenient_int(c) == F.lit(n), F.lit(False))


def target_flag(size: ColumnOrName, partners: ColumnOrName,
                size_code: str = "03", min_partners: int = 1) -> Column:
    """Target company: size code is exactly ``size_code`` (as text) and more
    than ``min_partners`` partners.  Unknown is false."""
    return F.coalesce((_col(size) == F.lit(size_code)) & (_col(partners) > F.lit(min_partners)),
                      F.lit(False))


def is_well_formed_key(c: ColumnOrName, digits: int = 8) -> Column:
    """True when the key is exactly ``digits`` ASCII digits; NULL keys are false."""
    return F.coalesce(_col(c).rlike("^[0-9]{%d}\\z" % digits), F.lit(False))


def is_valid_yyyymmdd(c: ColumnOrName, min_year: int = 1800) -> Column:
    """True when the text is eight ASCII digits forming a real Gregorian date
    ``YYYYMMDD`` with year ``min_year`` or later.  NULL stays NULL."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyyMMdd")
    well_formed = c.rlike(r"^[0-9]{8}\z")
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(
            well_formed
            & (F.substring(c, 1, 4).try_cast("int") >= F.lit(min_year))
            & (F.date_format(parsed, "yyyyMMdd") == c),
            F.lit(False),
        )
    )


def person_name(c: ColumnOrName) -> Column:
    """Normalise a person's name: trim surrounding white space and upper-case.
    Inner spacing and accents are kept."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def snapshot_token(path: ColumnOrName) -> Column:
    """Snapshot date token of a registry file name, e.g. ``D50614``.

    The first dot-separated part of the base name that is ``D``/``d`` and five
    digits, upper-cased; NULL when there is none.
    """
    base = F.regexp_extract(_col(path), r"([^/]*)\z", 1)
    parts = F.filter(F.split(base, r"\."), lambda p: p.rlike(r"^[Dd][0-9]{5}\z"))
    return F.upper(F.try_element_at(parts, F.lit(1)))
