"""Pack-size rules: the first quantity and unit in free text, and size from a unit price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import col_or, strip, try_cast

# Each shop's size pattern, case-insensitive with Unicode digits and spaces. The dk and de
# forms end a metric unit at white space or the end of the text; uk has no closing boundary,
# so "No 2 Gel" gives "2 G". (?d) makes "$" behave as in the shops' own tools (only "\n" ends
# a line).
SIZE_PATTERNS = {
    "dk": r"(?iUd)\d+[.,]?\d*\s?(?:ml(?:\s|$)|fl\.\s?oz|g(?:\s|$)|oz\.|kg(?:\s|$)|stk(?:$|\s|\.))",
    "de": r"(?iUd)\d+[.,]?\d*\s?(?:ml(?:\s|$)|fl\.\s?oz|g(?:\s|$)|oz\.|kg(?:\s|$)|St\.)",
    "uk": r"(?iU)\d+[.]?\d*\s?(?:ml|fl\.\s?oz|g|oz\.)",
}


def size_from_text(c: Column | str, profile: str) -> Column:
    """The first match of the profile's size pattern, whole and unstripped; null if none."""
    return F.regexp_substr(col_or(c), F.lit(SIZE_PATTERNS[profile]))


def _number(c: Column) -> Column:
    return try_cast(F.regexp_substr(c, F.lit(r"(?U)\d+[.]?\d*")), "double")


def size_from_unit_price(price: Column, unit_price: Column) -> Column:
    """Pack size = price / (unit money / unit quantity), e.g. 5.00 at 2.00 per 100ml -> 250.0ml.

    The unit money is in pence when its first non-numeric token is ``p``, otherwise in pounds.
    Pence sizes are rounded to an integer, pound sizes to one decimal (both half-even on the
    exact binary value). Any unparsable part, a missing "per" quantity or a zero unit price
    gives null.
    """
    not_num = r"(?U)[^\d+ .]+"
    parts = F.split(unit_price, "per")
    left = F.element_at(parts, 1)
    right = F.element_at(parts, -1)
    unit = F.regexp_substr(right, F.lit(not_num))
    money = F.regexp_substr(left, F.lit(not_num))
    p = try_cast(F.replace(price, F.lit("£"), F.lit("")), "double")
    u = _number(left)
    q = try_cast(F.replace(right, unit, F.lit("")), "double")
    amount = F.try_divide(p, F.try_divide(u, q))
    pence = F.coalesce(strip(money) == "p", F.lit(False))
    shown = F.when(pence, F.call_function("format_number", amount * 100, F.lit("0"))).otherwise(
        F.call_function("format_number", amount, F.lit("0.0"))
    )
    ok = (F.instr(unit_price, "per") > 0) & unit.isNotNull() & amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != float("inf"))
    return F.when(ok, F.concat(shown, unit))

