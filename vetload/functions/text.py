"""Text column builders: cleaning, code comparison, labels and money parsing.

Everything here returns a native ``Column`` so it runs inside whole-stage code
generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators (0x1C-0x1F) that Python's
# str.strip() also removes.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Zone suffixes cut from timestamp text, tried in this order.
ZONE_SUFFIXES = (" -03", " +00", " GMT")
# Markers that make a text column look like zoned timestamp text.
ZONE_MARKERS = ("-03", "+00", "GMT")

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs included; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_WHITE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """NULL becomes ``""`` and surrounding white space is removed.

    Inner spaces, case and accents are kept, so cleaning twice equals cleaning once.
    """
    return strip_white_space(F.coalesce(_col(c), F.lit("")))


def normalise_code(c: Column | str) -> Column:
    """A code as a case-insensitive, trailing-space-insensitive key (``"fat "`` -> ``"FAT"``)."""
    return F.upper(F.rtrim(_col(c)))


def code_equals(c: Column | str, value: str) -> Column:
    """Compare a code ignoring case and trailing spaces; NULL never matches."""
    return normalise_code(c) == F.lit(value.rstrip(" ").upper())


def code_in(c: Column | str, values: Iterable[str]) -> Column:
    """Membership of a code in a list, ignoring case and trailing spaces."""
    return normalise_code(c).isin([v.rstrip(" ").upper() for v in values])


def contains_any(c: Column | str, keywords: Iterable[str]) -> Column:
    """True when the text contains any keyword, ignoring case; NULL text gives NULL (no match)."""
    lowered = F.lower(_col(c))
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    cond = None
    for kw in keywords:
        term = lowered.contains(F.lit(kw.lower()))
        cond = term if cond is None else (cond | term)
    return cond


def document_label(kind: Column | str, series: Column | str, number: Column | str) -> Column:
    """``<type> <series>/<number>``, each part as stored; NULL when any part is NULL."""
    return F.concat(_col(kind), F.lit(" "), _col(series), F.lit("/"), _col(number).cast("string"))


def period_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` from a year and a month; NULL when either is NULL."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def output_name(label: Column | str, suffix: str) -> Column:
    """Dataset name for a class: its first 15 characters, slashes as ``_``, then the suffix."""
    short = F.translate(F.substring(_col(label), 1, 15), "/\\", "__")
    return F.concat(short, F.lit(suffix))


def output_name_text(label: str, suffix: str) -> str:
    """The same rule as :func:`output_name`, for a label already on the driver."""
    return label[:15].replace("/", "_").replace("\\", "_") + suffix


def strip_zone_suffix(c: Column | str, suffixes: Iterable[str] = ZONE_SUFFIXES) -> Column:
    """Cut timestamp text at the first zone suffix found, without shifting the time.

    The suffixes are tried in order; the first one the text contains wins and the
    text before its first occurrence is kept. Other text is returned unchanged.
    """
    text = _col(c)
    out = text
    for suffix in reversed(list(suffixes)):
        out = F.when(text.contains(suffix), F.substring_index(text, suffix, 1)).otherwise(out)
    return out


def looks_zoned(c: Column | str, markers: Iterable[str] = ZONE_MARKERS) -> Column:
    """True when the text contains any zone marker."""
    text = _col(c)
    cond = None
    for m in markers:
        term = text.contains(m)
        cond = term if cond is None else (cond | term)
    return cond


def parse_money(c: Column | str, thousands_separator: bool = False) -> Column:
    """Parse money kept as text; NULL, empty or unreadable text gives 0.

    Commas become points, ``R$`` is removed and white space trimmed, then the text must
    be a plain decimal number. With the default rules ``"R$ 12,50"`` is 12.50 but
    ``"1.234,56"`` becomes ``"1.234.56"`` and counts as 0. With
    ``thousands_separator=True`` points are dropped before commas turn into points,
    so ``"R$ 1.234,56"`` is 1234.56.
    """
    text = _col(c).cast("string")
    if thousands_separator:
        text = F.replace(text, F.lit("."), F.lit(""))
    text = F.replace(text, F.lit(","), F.lit("."))
    text = F.replace(text, F.lit("R$"), F.lit(""))
    text = strip_white_space(text)
    value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,6)"))
    return F.coalesce(value, F.lit(0).cast("decimal(38,6)"))
