"""Samples that keep rare classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_classes(rows: DataFrame, label: str, by: str, most: int) -> DataFrame:
    """About ``most`` rows at most of each value of ``label``, picked by a hash of ``by``.

    Adds weight, the number of rows that each row stands for.  Smaller classes
    are kept whole.  Classes are few, as languages are.
    """
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    pairs = [F.lit(x) for k, n in sizes.items() if n > most for x in (k, most / n)]
    if not pairs:
        return rows.withColumn("weight", F.lit(1.0))
    share = F.coalesce(F.create_map(*pairs)[F.col(label)], F.lit(1.0))
    place = F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(place < share).withColumn("weight", 1 / share)
