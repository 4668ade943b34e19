"""Expressions that truncate ``timestamp_ntz`` columns to calendar periods.

``date_trunc`` converts through the session time zone and shifts timestamps that fall in a
daylight-saving gap. These expressions do not depend on the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from soundloom.functions.sql_text import quoted


def week_start(name: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    day = f"date({quoted(name)})"
    return expr(f"date_sub({day}, weekday({day}))")


def hour_start(name: str) -> Column:
    """Truncate the timestamp to the hour."""
    timestamp = quoted(name)
    return expr(
        f"cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )
