"""Tables written between steps leave no shuffle files behind."""

import time

import pytest

from smogwatch.llm.frames import SHUFFLE_CLEANUP, checkpointed, stored


def shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


@pytest.mark.parametrize("write", [checkpointed, stored])
def test_written_tables_leave_no_shuffle_files(spark, write):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    written = write(spark.range(1000).repartition(4, "id"))
    until = time.monotonic() + 20
    while (left := {f for f in shuffle_files(spark) - before if f.endswith(".data")}) and time.monotonic() < until:
        time.sleep(0.2)  # Spark drops them in the background
    assert not left and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert written.count() == 1000
