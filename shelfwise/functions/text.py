"""Column expressions for text rules that Spark's built-ins do not state directly.

All of them stay JVM-side (regular expressions and higher-order functions), so they run
inside whole-stage code generation with the rest of a projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as shops' text tools see it: Unicode White_Space plus the four ASCII
# information separators (U+001C..U+001F), which also count as space there.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"

# Letters that have case; a title-cased word is a maximal run of them.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, type_name: str) -> Column:
    """Cast that gives null instead of failing on bad input (ANSI mode is on)."""
    return col_or(c).try_cast(type_name)


def strip(c: Column | str) -> Column:
    """Remove white space (no-break spaces included) at both ends."""
    return F.regexp_replace(col_or(c), _STRIP, "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of cased letters and lower-case the rest.

    ``l'oreal 3ina`` becomes ``L'Oreal 3Ina``, unlike ``initcap``, which only looks at spaces.
    """
    runs = F.regexp_extract_all(col_or(c), F.lit(rf"([{_CASED}]+|[^{_CASED}]+)"), 1)

    def first_title(ch: Column) -> Column:
        # Title case of one letter: its titlecase mapping, which for 'ß' is 'Ss', not 'SS'.
        return F.when(ch == "ß", F.lit("Ss")).otherwise(F.initcap(ch))

    cased = F.transform(runs, lambda r: F.concat(first_title(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))))
    return F.array_join(cased, "")


def na(c: Column | str, missing: str = "N/A") -> Column:
    """The value, or the missing marker when it is null or empty text."""
    c = col_or(c)
    return F.when(c.isNull() | (c == ""), F.lit(missing)).otherwise(c)


def first_match(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; null when there is no match.

    ``regexp_extract`` cannot tell "no match" from "matched empty text"; this can.
    """
    return F.try_element_at(F.regexp_extract_all(col_or(c), F.lit(pattern), group), F.lit(1))


def all_matches(c: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(col_or(c), F.lit(pattern), group)


def non_empty_stripped_join(arr: Column, sep: str) -> Column:
    """Strip every element, drop the empty ones and join the rest with ``sep``."""
    stripped = F.transform(arr, lambda x: strip(x))
    return F.array_join(F.filter(stripped, lambda x: x.isNotNull() & (x != "")), sep)


def contains_text(c: Column, part: Column | str) -> Column:
    """Substring test that is null-safe on ``c`` (null gives false)."""
    p = F.lit(part) if isinstance(part, str) else part
    return F.coalesce(F.instr(c, p) > 0, F.lit(False))
