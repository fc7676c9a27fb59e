"""The click-to-view ratio, floored to two decimals with exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floored_ratio(clicks: Column, views: Column) -> Column:
    """``floor(100 * clicks / views) / 100`` as a double, or 0.0 when there are no views.

    The floor is taken by integer division, so 29/100 gives 0.29 where a floating-point quotient floors to 0.28,
    and 601/200 gives 3.0. The last division by 100 is correctly rounded, so the
    result is the nearest double to the two-decimal value.
    """
    scaled = clicks.cast("long") * F.lit(100)
    hundredths = F.call_function("div", scaled, views)
    return F.when(views > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))
