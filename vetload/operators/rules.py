"""Business rules: service class, standard hours and ward type.

Each rule list is ordered and the first matching rule wins. Class and hours rules
compare cleaned text (NULL as ``""``, surrounding white space removed) exactly and
case-sensitively; the ward rule follows the database's case-insensitive matching.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.text import clean_text, code_in, contains_any

CLASS_COLUMN = "Classificacao"
HOURS_COLUMN = "hora"
HOURS_TYPE = "decimal(4,2)"

# Family names that make a line a visit (follow-up or consultation).
VISIT_FAMILIES = ("Retorno", "Consulta", "Consultas")
# Family names of a consultation proper.
CONSULTATION_FAMILIES = ("Consulta", "Consultas")

# Service classes.
CARDIOLOGY = "Cardiologia"
IMAGING = "Imagem"
SURGERY = "Bloco Cirurgico"
CLINIC = "Clinica"
OTHER = "Outros"

# Standard hours per line, by class and condition.
HOURS_CARDIOLOGY = Decimal("0.75")
HOURS_CLINIC_CARDIOLOGY = Decimal("1.50")
HOURS_CLINIC_CONSULTATION = Decimal("1.00")
HOURS_CLINIC_OTHER = Decimal("0.50")
HOURS_IMAGING_RB = Decimal("0.50")
HOURS_IMAGING_OTHER = Decimal("0.67")
HOURS_SURGERY = Decimal("3.00")
HOURS_DEFAULT = Decimal("0.00")
# The centre whose imaging takes the shorter standard time.
IMAGING_FAST_CENTRE = "RB"

# Centres with an intensive care unit, and the ward text that marks one.
ICU_CENTRES = ("BL", "BT", "CB", "MA")
ICU_WARD_MARKER = "intensiva"
ICU_LABEL = "UTI"
WARD_LABEL = "Inter"


def first_match(rules: list[tuple[Column, object]], default: object) -> Column:
    """``CASE WHEN`` chain over ordered ``(condition, value)`` rules; the first true wins."""
    out = None
    for cond, value in rules:
        lit = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, lit) if out is None else out.when(cond, lit)
    default_lit = default if isinstance(default, Column) else F.lit(default)
    return default_lit if out is None else out.otherwise(default_lit)


def service_class(section: Column | str = "Secao", family: Column | str = "Familia") -> Column:
    """One of five service classes from the product section and family."""
    s = clean_text(section)
    f = clean_text(family)
    visit = f.isin(*VISIT_FAMILIES)
    return first_match([
        ((s == CARDIOLOGY) & ~visit, CARDIOLOGY),
        (s == IMAGING, IMAGING),
        (f == "Cirurgia", SURGERY),
        (visit, CLINIC),
    ], OTHER)


def standard_hours(service: Column | str = CLASS_COLUMN, section: Column | str = "Secao",
                   family: Column | str = "Familia", centre: Column | str | None = "Centro") -> Column:
    """Standard hours of one line from its class, section, family and centre.

    Quantity does not matter. Without a centre column imaging takes the longer time.
    """
    cls = F.col(service) if isinstance(service, str) else service
    s = clean_text(section)
    f = clean_text(family)
    c = clean_text(centre) if centre is not None else F.lit("")

    def h(value: Decimal) -> Column:
        return F.lit(value).cast(HOURS_TYPE)

    return first_match([
        (cls == CARDIOLOGY, h(HOURS_CARDIOLOGY)),
        ((cls == CLINIC) & (s == CARDIOLOGY), h(HOURS_CLINIC_CARDIOLOGY)),
        ((cls == CLINIC) & f.isin(*CONSULTATION_FAMILIES), h(HOURS_CLINIC_CONSULTATION)),
        (cls == CLINIC, h(HOURS_CLINIC_OTHER)),
        ((cls == IMAGING) & (c == IMAGING_FAST_CENTRE), h(HOURS_IMAGING_RB)),
        (cls == IMAGING, h(HOURS_IMAGING_OTHER)),
        (cls == SURGERY, h(HOURS_SURGERY)),
    ], h(HOURS_DEFAULT))


def ward_type(ward: Column | str = "Zona", centre: Column | str = "Unidade") -> Column:
    """``UTI`` for an intensive ward at a centre with intensive care, else ``Inter``.

    The ward text matches ignoring case and the centre code ignoring case and trailing
    spaces; a missing ward or centre gives ``Inter``.
    """
    cond = F.coalesce(contains_any(ward, [ICU_WARD_MARKER]) & code_in(centre, ICU_CENTRES), F.lit(False))
    return F.when(cond, F.lit(ICU_LABEL)).otherwise(F.lit(WARD_LABEL))


def with_service_class(df: DataFrame) -> DataFrame:
    """Add ``Classificacao`` from ``Secao`` and ``Familia``."""
    return df.withColumn(CLASS_COLUMN, service_class("Secao", "Familia"))


def with_standard_hours(df: DataFrame) -> DataFrame:
    """Add ``hora`` from the class, section, family and (when present) centre."""
    centre = "Centro" if "Centro" in df.columns else None
    return df.withColumn(HOURS_COLUMN, standard_hours(CLASS_COLUMN, "Secao", "Familia", centre))
