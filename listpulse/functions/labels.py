"""Label values and series text of gauge samples, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Membership role codes as the list server stores them.
ROLE_NAMES: dict[int, str] = {1: "member", 2: "owner", 3: "moderator", 4: "nonmember"}

# Moderation request type codes as the list server stores them.
REQUEST_TYPE_NAMES: dict[int, str] = {1: "held_message", 2: "subscription", 3: "unsubscription"}

ROLE_MEMBER = 1
ROLE_OWNER = 2
ROLE_MODERATOR = 3
REQUEST_HELD_MESSAGE = 1

# Text of a missing label value.
NULL_LABEL = "None"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_text(c: Column | str) -> Column:
    """Any value as label text: its string form, or ``None`` when NULL."""
    return F.coalesce(col_of(c).cast("string"), F.lit(NULL_LABEL))


def flag_text(c: Column | str) -> Column:
    """A boolean as ``true`` or ``false``; NULL counts as false."""
    return F.when(col_of(c), F.lit("true")).otherwise(F.lit("false"))


def code_name(c: Column | str, names: Mapping[int, str]) -> Column:
    """Decode an enum code; unknown codes keep their digits and NULL becomes ``None``."""
    c = col_of(c)
    out = None
    for code, name in names.items():
        out = F.when(c == code, F.lit(name)) if out is None else out.when(c == code, F.lit(name))
    return out.otherwise(label_text(c))


def role_name(c: Column | str) -> Column:
    return code_name(c, ROLE_NAMES)


def request_type_name(c: Column | str) -> Column:
    return code_name(c, REQUEST_TYPE_NAMES)


def escape_label_value(c: Column | str) -> Column:
    """Escape backslash, newline and double quote for the exposition format."""
    c = col_of(c)
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit('"'), F.lit('\\"'))


def unescaped_label(c: Column | str) -> Column:
    """The value that ``escape_label_value`` was given; unknown escapes stay as they are."""
    # Escaped backslashes come first from the left, so what lies between them holds only the other escapes.
    parts = F.split(col_of(c), r"\\\\", -1)
    plain = F.transform(parts, lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit('\\"'), F.lit('"')))
    return F.array_join(plain, "\\")


def series_text(labels: Mapping[str, Column | str] | Sequence[tuple[str, Column | str]]) -> Column:
    """Labels sorted by name as ``name="value"`` pairs joined by commas; '' when none.

    Label names are fixed per family, so they are sorted once while the plan is
    built; values are turned into label text and escaped per row.
    """
    items = sorted(labels.items() if isinstance(labels, Mapping) else labels)
    if not items:
        return F.lit("")
    parts: list[Column] = []
    for i, (name, value) in enumerate(items):
        prefix = ("," if i else "") + f'{name}="'
        parts.extend([F.lit(prefix), escape_label_value(label_text(value)), F.lit('"')])
    return F.concat(*parts)
