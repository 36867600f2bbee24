import os

from svcpulse.session import run_dir, shared_dir


def test_outputs_go_under_the_shared_checkpoint_dir(spark):
    root = shared_dir(spark)
    assert root.rstrip("/") == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert os.path.commonpath([a, root]) == root
