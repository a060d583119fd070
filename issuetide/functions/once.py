"""Work out a value once for use inside the function of a higher-order expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated a single time.

    An expression inside the function given to ``transform`` or ``filter`` is
    evaluated again for every element; splitting a long text there would take
    time that grows with the square of its length.
    """
    return F.transform(F.array(value), use)[0]
