import time

from revsense.session import SHUFFLE_CLEANUP, materialize, shared_dir, work_dir


def test_work_dirs_are_fresh_folders_under_the_shared_dir(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base + "/") and b.startswith(base + "/")


def test_materialize_writes_and_reads_back(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    stored = materialize(df, f"{work_dir(spark, 't-materialize')}/table")
    assert sorted(tuple(r) for r in stored.collect()) == [(i, 2 * i) for i in range(100)]
    assert "FileScan" in stored._jdf.queryExecution().executedPlan().toString()


def test_shuffle_files_are_gone_when_the_next_table_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffles()
    materialize(spark.range(1000).repartition(3, "id"), work_dir(spark, "t-shuffles"))
    first = shuffles() - before
    materialize(spark.range(10), work_dir(spark, "t-shuffles"))
    # Files are deleted in the background.
    deadline = time.time() + 10
    while first & shuffles() and time.time() < deadline:
        time.sleep(0.2)
    assert not first & shuffles()


def test_shuffle_files_go_when_their_own_table_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP, "false")
    materialize(spark.range(1000).repartition(3, "id"), work_dir(spark, "t-shuffles"))
    deadline = time.time() + 10
    while shuffles() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == setting
