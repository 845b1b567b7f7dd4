from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import functions as F

from lateboard.workspace import broadcast_file, scratch_scope


def test_every_task_reads_full_broadcast_file_after_scratch_scope_exits(spark):
    chunks = [bytes(range(256)), b"", b"end"]
    with scratch_scope():
        name = broadcast_file(spark, iter(chunks))
    read_file_udf = F.udf(lambda: Path(SparkFiles.get(name)).read_bytes(), "binary")
    assert (
        spark.range(3, numPartitions=3).select(read_file_udf()).collect()
        == [(b"".join(chunks),)] * 3
    )
