"""Record comparison.

Bronze tracks a change when any of the fifteen attributes differs as raw text,
with null equal to '' ('0' for the coordinates). Case, spaces and Unicode form
all count, so '1.5' differs from '1.50'. This is deliberately not a null-safe
comparison: null and '' are the same value here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata import spec


def _canonical(c: Column, column: str) -> Column:
    return F.coalesce(c.cast("string"), F.lit(spec.null_stand_in(column)))


def differs(
    left: Callable[[str], Column],
    right: Callable[[str], Column],
    attributes: Sequence[str] = spec.ATTRIBUTES,
) -> Column:
    """True when any attribute differs, null standing in as '' or '0'."""
    terms = [_canonical(left(a), a) != _canonical(right(a), a) for a in attributes]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def change_key(attributes: Sequence[str] = spec.ATTRIBUTES, prefix: str = "") -> Column:
    """Struct of canonical attribute values: two records are unchanged exactly
    when their keys are equal."""
    return F.struct(*[_canonical(F.col(prefix + a), a).alias(a) for a in attributes])


def null_safe_differs(
    left: Callable[[str], Column],
    right: Callable[[str], Column],
    attributes: Sequence[str],
) -> Column:
    """True when any attribute differs, null equal to null but not to ''."""
    terms = [~left(a).eqNullSafe(right(a)) for a in attributes]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
