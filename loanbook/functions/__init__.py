"""Column expressions shared by the operators.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.

Two kinds of rounding appear in the portfolio rules:

- cleaning and features round doubles the way NumPy does: scale by a power of
  ten and round half to even (``np_round``);
- reports round exact quotients half away from zero, as SQL ``numeric`` does
  (``half_up_quotient``). Counts and sums of cents are integers, so the
  quotient is rounded with integer arithmetic and never through a truncated
  decimal or a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() removes: Unicode white space plus the four
# ASCII information separators 0x1C-0x1F.
_WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
_EDGE_WS = "(?U)^" + _WS + "+|" + _WS + "+\\z"
# A zero-width split point after every character that is not a letter.
_AFTER_NON_LETTER = "(?<=[^\\p{L}])"

# One lakh, the unit of the income bands.
LAKH = 100_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo=None, hi=None, dtype: T.DataType | None = None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL. ``dtype`` keeps the column type."""
    c = col(c)
    out = None
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = (out.when(c > F.lit(hi), F.lit(hi)) if out is not None
               else F.when(c > F.lit(hi), F.lit(hi)))
    out = out.otherwise(c) if out is not None else c
    return out.cast(dtype) if dtype is not None else out


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def np_round(c: str | Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy does."""
    scale = float(10 ** places)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def _dec(c: Column) -> Column:
    return c.cast(T.DecimalType(38, 0))


def half_up_int(num: str | Column, den: str | Column) -> Column:
    """Integer ``num / den`` rounded half away from zero, as decimal(38, 0)."""
    n = _dec(col(num))
    d = _dec(col(den))
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = _dec((a - a % b) / b)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, _dec(q * sign))


def half_up_quotient(num: str | Column, den: str | Column, places: int, scale: int = 0) -> Column:
    """``num / 10**scale / den`` rounded half away from zero to ``places``, as double.

    ``num`` and ``den`` must hold integers (counts, or sums of cents with
    ``scale=2``). The quotient is exact: it is computed as an integer division
    on decimal(38, 0). NULL when either side is NULL or ``den`` is 0.
    """
    n = _dec(col(num))
    d = _dec(col(den))
    shift = places - scale
    if shift >= 0:
        n = n * F.lit(10 ** shift).cast(T.DecimalType(38, 0))
    else:
        d = d * F.lit(10 ** (-shift)).cast(T.DecimalType(38, 0))
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = _dec((a - a % b) / b)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    # Divided as a decimal: a double holds only 15 digits of a long quotient exactly.
    value = (_dec(q * sign) / _dec(F.lit(10 ** places))).cast("double")
    return F.when(d != 0, value)


def half_up_mean(c: str | Column, scale: int, places: int) -> Column:
    """Aggregate: mean of a decimal column with ``scale`` digits, rounded half up.

    Ignores NULL values; NULL when there are none.
    """
    c = col(c)
    unscaled = F.sum(_dec(c * F.lit(10 ** scale)))
    return half_up_quotient(unscaled, F.count(c), places, scale)


def pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return half_up_quotient(col(part) * 100, whole, places)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Every other letter is lower-cased; "d'souza-rao" gives "D'Souza-Rao".
    """
    parts = F.split(col(c), _AFTER_NON_LETTER)
    cased = F.transform(
        parts,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")


def tidy_text(c: str | Column) -> Column:
    """Strip surrounding white space, then title-case."""
    return title_case(strip_ws(c))


def status_key(c: str | Column) -> Column:
    """A status compared after trimming white space and ignoring case."""
    return F.lower(strip_ws(c))


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


# Report income bands: strict upper bounds in rupees, NULL income falls last.
INCOME_BANDS_STRICT = (
    (3 * LAKH, "< 3L"),
    (6 * LAKH, "3L-6L"),
    (10 * LAKH, "6L-10L"),
    (20 * LAKH, "10L-20L"),
)
INCOME_BAND_TOP = "> 20L"


def income_band_strict(income: str | Column) -> Column:
    """Income band with strict upper bounds; NULL income gives '> 20L'."""
    income = col(income)
    out = None
    for bound, label in INCOME_BANDS_STRICT:
        cond = income < F.lit(bound)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(INCOME_BAND_TOP)


def income_band_closed(income: str | Column) -> Column:
    """Income band on right-closed intervals (0, 3L], (3L, 6L], ...; else NULL."""
    income = col(income)
    out = F.when(income <= 0, F.lit(None).cast("string"))
    for bound, label in INCOME_BANDS_STRICT:
        out = out.when(income <= F.lit(bound), label)
    return out.when(income > F.lit(20 * LAKH), INCOME_BAND_TOP)


# Credit score report bands: strict upper bounds; labels sort in band order.
CREDIT_BANDS_REPORT = (
    (500, "1. Very Poor (< 500)"),
    (600, "2. Poor (500-599)"),
    (700, "3. Fair (600-699)"),
    (750, "4. Good (700-749)"),
)
CREDIT_BAND_REPORT_TOP = "5. Excellent (750+)"


def credit_band_report(score: str | Column) -> Column:
    """Report credit band label; a NULL score falls in the top band."""
    score = col(score)
    out = None
    for bound, label in CREDIT_BANDS_REPORT:
        cond = score < F.lit(bound)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(CREDIT_BAND_REPORT_TOP)


# Feature credit bands: right-closed intervals (lower, upper].
CREDIT_BANDS_FEATURE = (
    (299, 499, "Very Poor"),
    (499, 599, "Poor"),
    (599, 699, "Fair"),
    (699, 749, "Good"),
    (749, 900, "Excellent"),
)


def credit_band_feature(score: str | Column) -> Column:
    """Feature credit band on (299, 499], (499, 599], ... (749, 900]; else NULL."""
    score = col(score)
    out = None
    for lo, hi, label in CREDIT_BANDS_FEATURE:
        cond = (score > F.lit(lo)) & (score <= F.lit(hi))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def first_of_month(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))
