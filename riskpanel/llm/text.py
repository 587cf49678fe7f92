"""Column helpers shared by the text operators.

A word is a run of characters other than the six ASCII white-space ones.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"

#: Texts sent to a Python worker at a time.
TEXTS_PER_BATCH = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_texts_in_small_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batch size: Spark's 10,000 rows of long texts would fill a Python worker's memory."""
    current = int(spark.conf.get(BATCH_SETTING))
    if not 0 < current <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, whatever the optimiser collapses."""
    return F.transform(F.array(value), body)[0]


def folded_before(values: Column, zero: Column, fold, block: int = 128) -> Column:
    """For each element the fold of all earlier ones, such as a running sum.

    The folds of whole blocks come first, so no list is copied per element.
    """

    def inside(v: Column) -> Column:
        whole = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / block).cast("int")), lambda b: F.aggregate(F.slice(v, b * block + 1, block), zero, fold))
        starts = F.aggregate(whole, F.array(zero), lambda done, w: F.concat(done, F.array(fold(F.element_at(done, -1), w))))
        return let(starts, lambda s: F.transform(v, lambda x, i: F.aggregate(F.slice(v, i - i % block + 1, i % block), F.get(s, F.floor(i / block).cast("int")), fold)))

    return let(values, inside)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a text that is null or has none."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
