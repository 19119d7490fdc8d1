"""Document fingerprints: the smallest shingle hashes of a text.

The ``SIZE`` smallest distinct hashes of a document's word shingles are a
uniform sample of its shingles that does not depend on how the text was split
up: the fingerprint of a union is made of the smallest hashes of its parts'
fingerprints. Two fingerprints estimate the resemblance of their texts, the
containment of one in the other and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.words import let, shingle_set

SIZE = 128


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest shingle hashes of ``text``, ascending; empty for a text without words."""
    return F.slice(shingle_set(text), 1, size)


def merge_fingerprints(parts: DataFrame, keys: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each value of ``keys`` from those of its parts.

    Each task keeps only the ``size`` smallest hashes of a key before rows are
    shuffled. Keys whose parts are all empty get an empty fingerprint.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())
    return (hashes.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than ``size``."""
    highest = F.element_at(sketch, -1).cast("double")
    return (F.when(F.size(sketch) < size, F.size(sketch).cast("double"))
            .otherwise((size - 1) / (highest / 2.0 ** 64 + 0.5)))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has any."""
    sample = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    return let(sample, lambda s: F.when(F.size(s) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(s, a), b)) / F.size(s)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    share = resemblance(a, b, size) * distinct_shingles(union, size) / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def fingerprint_text(sketch: Column) -> Column:
    """The hashes as text, separated by spaces."""
    return F.array_join(sketch.cast("array<string>"), " ")
