"""Tables that jobs keep for themselves."""

from panelforge.workspace import discard, stored


def test_only_own_tables_are_discarded(spark, scratch_dir):
    kept, gone = (stored(spark.range(3), "numbers") for _ in range(2))
    folder = gone.inputFiles()[0].rsplit("/", 1)[0]
    discard(gone)
    discard(gone)
    discard(spark.read.parquet(kept.inputFiles()[0]))
    assert kept.count() == 3
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)
