"""DuckDB reference query for the profiling job in `line_items`."""

from tabreg.plans.shared_sql import described, quotient

_COLUMNS = (
    "l_quantity, l_extendedprice, l_discount, l_tax, unit_price, tax_per_discount"
)

LINEITEM_RATIO_PROFILE_SQL = f"""
    WITH ratios AS (
        SELECT *, {quotient("l_extendedprice", "l_quantity", 2)} AS unit_price,
               {quotient("l_tax", "l_discount", 4)} AS tax_per_discount
        FROM lineitem)
    {described("ratios", _COLUMNS)}"""
