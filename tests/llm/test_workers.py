"""Operators on workers that can't import the package."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

SCRIPT = '''
import sys, tempfile
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="svcpulse-workers-")).getOrCreate())
spark.sparkContext.setLogLevel("OFF")

@F.udf("boolean")
def installed(_):
    from importlib.util import find_spec
    return find_spec("svcpulse") is not None

assert not spark.range(1).select(installed("id")).first()[0]
sys.path.insert(0, sys.argv[1])
from svcpulse.llm import queries
for name in sys.argv[3:]:
    getattr(queries, name)(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("ran", name, flush=True)
'''


def test_workers_need_not_have_the_package(sf0001):
    here = Path(__file__).resolve().parents[2]
    from svcpulse.llm import queries
    names = [name for name, job in vars(queries).items()
             if getattr(job, "__module__", "") == queries.__name__
             and list(getattr(job, "__annotations__", {})) == ["spark", "root", "return"]]
    assert len(names) >= 9
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" or "svcpulse" in v}
    ran = subprocess.run([sys.executable, "-c", SCRIPT, str(here), os.path.abspath(sf0001), *names],
                         cwd=tempfile.mkdtemp(prefix="svcpulse-elsewhere-"), env=env,
                         capture_output=True, text=True, timeout=900)
    assert ran.returncode == 0, ran.stderr[-3000:]
    assert ran.stdout.split().count("ran") == len(names)
