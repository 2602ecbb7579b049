"""Expressions for brand groups and arrays with one element per brand.

Most jobs store a day's ten counts as an array in a single row. This cuts the number of rows to
shuffle, sort and join by a factor of ten, and keeps the row width fixed regardless of how many
reports the day has.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.domain import BRAND_GROUPS, BRANDS


def aggregate_per_brand(agg_expr: str) -> Column:
    """Apply a SQL aggregate to each brand's rows, returning an array with one element per brand."""
    elements_sql = ", ".join(
        f"{agg_expr} FILTER (WHERE brand = {brand})" for brand in BRANDS
    )
    return F.expr(f"array({elements_sql})")


def brand_mask() -> Column:
    """Aggregate known brands into a BIGINT bitmask with a bit set for each brand present."""
    return F.expr("bit_or(shiftleft(1L, brand))")


def get_brand_element(array_col: str) -> Column:
    """Return the per-brand array element for the row's ``brand``, or null for an unknown brand."""
    min_brand, max_brand = BRANDS[0], BRANDS[-1]
    return F.expr(
        f"IF(brand BETWEEN {min_brand} AND {max_brand}, {array_col}[brand - {min_brand}], NULL)"
    )


def brand_element_exprs(array_col: str, brands: Sequence[int] = BRANDS) -> list[str]:
    """Return SQL expressions that select the given brands' elements from a per-brand array."""
    return [f"{array_col}[{BRANDS.index(brand)}]" for brand in brands]


def sum_brand_elements(array_col: str, brands: Sequence[int] = BRANDS) -> Column:
    """Sum the array elements for the given brands, treating nulls as 0."""
    return F.expr(
        " + ".join(
            f"coalesce({element}, 0)"
            for element in brand_element_exprs(array_col, brands)
        )
    )


def count_non_null_elements(array_col: str, brands: Sequence[int] = BRANDS) -> Column:
    """Count the non-null array elements for the given brands."""
    return F.expr(
        " + ".join(
            f"bigint({element} IS NOT NULL)"
            for element in brand_element_exprs(array_col, brands)
        )
    )


def explode_brands() -> Column:
    """Generate one row per brand."""
    return F.expr(f"explode(sequence({BRANDS[0]}, {BRANDS[-1]}))")


def is_known_brand(brand: Column) -> Column:
    """Return whether the code is a known brand."""
    return brand.between(BRANDS[0], BRANDS[-1])


def group_flags(brand: Column) -> dict[str, Column]:
    """Return one membership flag per brand group, keyed by column name."""
    return {f"is_{name}": brand.isin(*codes) for name, codes in BRAND_GROUPS.items()}


def brand_features() -> dict[str, list[int]]:
    """Return the ``brand`` and ``group_flags`` values for each position in a per-brand array."""
    flags = {
        f"is_{name}": [b in codes for b in BRANDS]
        for name, codes in BRAND_GROUPS.items()
    }
    return {"brand": list(BRANDS), **flags}
