"""Text column functions: placeholders, digit runs, regex helpers, numbers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text after grouping commas are deleted and spaces trimmed:
# optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def scrub_placeholder(c: Column, filler: str | None = None) -> Column:
    """Replace a cell whose first character is '#' by ``filler`` (null by default)."""
    return F.when(c.startswith("#"), F.lit(filler)).otherwise(c)


# Leading zeros of a digit run; a whole run of at most 18 digits (fits a bigint); a longer one.
LEADING_ZEROS = r"(?<![0-9])0+(?=[0-9])"
CODE_RUN = r"(?<![0-9])[0-9]{1,18}(?![0-9])"
LONG_RUN = r"[0-9]{19}"


def digit_runs(c: Column, pattern: str = "[0-9]+") -> Column:
    """Every match of ``pattern`` (by default each maximal ASCII digit run), as text.

    Null text gives an empty array.
    """
    return F.coalesce(F.regexp_extract_all(c, F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def course_codes(*cols: Column) -> Column:
    """Distinct course codes found in the given key columns, as canonical digit text.

    Cells starting with '#' are placeholders and yield nothing. Leading zeros
    are dropped, so equal numbers give equal text. Runs longer than 18 digits
    are no course number; together they give one null code. Built from regular
    expressions only (no lambda functions), so the projection stays inside
    whole-stage code generation.
    """
    none = F.array().cast("array<string>")
    found = []
    for c in cols:
        text = F.regexp_replace(scrub_placeholder(c), LEADING_ZEROS, "")
        unreadable = F.when(text.rlike(LONG_RUN), F.array(F.lit(None).cast("string"))).otherwise(none)
        found += [digit_runs(text, CODE_RUN), unreadable]
    return F.array_distinct(F.concat(*found))


def first_word(c: Column) -> Column:
    """Text before the first space (the whole text if it has none)."""
    return F.substring_index(c, " ", 1)


def regex_detect(c: Column, pattern: str, ignore_case: bool = False) -> Column:
    return c.rlike(("(?i)" if ignore_case else "") + pattern)


def regex_replace_first(c: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (``replacement`` may use $1..)."""
    return F.regexp_replace(c, F.lit(f"^(.*?){pattern}"),
                            F.lit("$1" + _shift_groups(replacement)))


def _shift_groups(replacement: str) -> str:
    # The leading '(.*?)' takes group 1, so user groups move up by one.
    out, i = [], 0
    while i < len(replacement):
        ch = replacement[i]
        if ch == "$" and i + 1 < len(replacement) and replacement[i + 1].isdigit():
            out.append("$" + str(int(replacement[i + 1]) + 1))
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def remove_first(c: Column, literal: str) -> Column:
    """Remove the first occurrence of a literal substring."""
    pos = F.instr(c, literal)
    return F.when(pos > 0, F.concat(F.substring(c, F.lit(1), pos - 1),
                                    F.substring(c, pos + len(literal), F.lit(1 << 30)))
                  ).otherwise(c)


def right(c: Column, n: int) -> Column:
    """Last ``n`` characters."""
    return F.right(c, F.lit(n))


def parse_decimal_text(c: Column, grouping: str = ",") -> Column:
    """Number held as text: delete every grouping mark, trim, read as double.

    Empty, null or non-numeric text gives null.
    """
    cleaned = F.trim(F.translate(c, grouping, "")) if grouping else F.trim(c)
    return F.when(cleaned.rlike(DECIMAL_TEXT), cleaned.try_cast("double"))


def unite(sep: str, *cols: Column) -> Column:
    """Join columns with ``sep``, writing null as 'NA'."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("NA")) for c in cols])
