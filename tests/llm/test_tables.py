"""What is left on the disks by tables stored in between."""

import time

from pyspark.sql import functions as F

from snapwright.llm.tables import REMOVE_SHUFFLES, stored


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_what_was_shuffled_for_a_stored_table_is_removed(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(REMOVE_SHUFFLES, None)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "shuffle-test")
    until = time.time() + 10  # Spark removes them in the background
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert sorted(r.rest for r in table.collect()) == list(range(7))
    assert spark.conf.get(REMOVE_SHUFFLES, None) == setting
