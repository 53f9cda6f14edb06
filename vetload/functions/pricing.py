"""Price column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetload.functions.text import contains_any

# Text in a product description that marks a membership price.
MEMBERSHIP_MARKER = "Clube"


def list_price(description: Column | str, pvp1: Column | str, pvp4: Column | str,
               marker: str = MEMBERSHIP_MARKER) -> Column:
    """The membership price ``Pvp4`` for products whose description contains the marker
    (ignoring case), else the list price ``Pvp1``, also for a missing description."""
    desc = F.col(description) if isinstance(description, str) else description
    p1 = F.col(pvp1) if isinstance(pvp1, str) else pvp1
    p4 = F.col(pvp4) if isinstance(pvp4, str) else pvp4
    return F.when(F.coalesce(contains_any(desc, [marker]), F.lit(False)), p4).otherwise(p1)


def list_value(price: Column | str, quantity: Column | str) -> Column:
    """List price times quantity, exact in decimal: ``decimal(18,2) * decimal(12,3)``
    gives ``decimal(31,5)``. No discount is applied; NULL when either side is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (p * q).cast("decimal(31,5)")
