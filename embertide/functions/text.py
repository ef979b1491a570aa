"""Text normalization shared by the queries that ignore case and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_spaces(c: Column | str, case: str = "upper") -> Column:
    """Trim, collapse each inner run of white space to one space and fold case.

    ``case`` is ``"upper"``, ``"lower"`` or ``"keep"``.
    """
    text = F.col(c) if isinstance(c, str) else c
    squeezed = F.trim(F.regexp_replace(text, r"\s+", " "))
    if case == "upper":
        return F.upper(squeezed)
    if case == "lower":
        return F.lower(squeezed)
    return squeezed


def plain_decimal(number: Column) -> Column:
    """The shortest text that gives the number back, never in E notation.

    Whole values end in ``.0``.
    """
    text = number.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    power = part(4).try_cast("int")
    filled = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    rest = F.substring(filled, power + 2, F.length(filled))
    large = F.concat(F.substring(filled, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def distinct_names(names: list[str]) -> list[str]:
    """The names, each made unique whatever its case by a number at its end."""
    taken = {name.lower() for name in names}
    seen: set[str] = set()
    out = []
    for name in names:
        label, n = name, 2
        while label.lower() in seen or (label != name and label.lower() in taken):
            label, n = f"{name}_{n}", n + 1
        seen.add(label.lower())
        out.append(label)
    return out
