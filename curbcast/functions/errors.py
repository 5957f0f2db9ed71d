"""Row-level forecast errors, averaged to compute MAE and MAPE."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.functions.clock import as_column

# Machine epsilon for doubles. As the minimum denominator, it keeps the error finite when the
# actual value is 0.
MAPE_EPSILON = 2.0**-52


def absolute_error(actual: Column | str, forecast: Column | str) -> Column:
    return F.abs(as_column(actual) - as_column(forecast))


def percentage_error(actual: Column | str, forecast: Column | str) -> Column:
    """Return the absolute error as a fraction of the actual, or null if either input is null."""
    return absolute_error(actual, forecast) / F.greatest(
        F.abs(actual), F.lit(MAPE_EPSILON)
    )
