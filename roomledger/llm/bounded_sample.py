"""A sample of fixed size whose cost on the driver does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def rows_of_lowest_hash(table: DataFrame, key: str, size: int, fit: str = "true") -> list[Row]:
    """Of the rows that are ``fit``, the ``size`` (all, if there are fewer) whose ``key`` has the lowest hashes.

    Sorting alone would send that many rows of every partition to the driver.
    So only hashes below a bound take part, which leaves a few times ``size``
    rows of the whole table; the bound rises if too few are found.
    """
    share = 4 * size / max(table.count(), 1)
    table = table.where(fit)
    while True:
        part = table if share >= 1 else table.where(F.xxhash64(key) < int((share - 0.5) * 2 ** 64))
        rows = part.orderBy(F.xxhash64(key), key).limit(size).collect()
        if len(rows) == size or share >= 1:
            return rows
        share *= 8
