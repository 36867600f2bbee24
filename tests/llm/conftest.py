import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session", autouse=True)
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")


@pytest.fixture()
def texts(spark):
    """Documents from (id, text) pairs, with columns whose names the operators use themselves."""
    def make(rows):
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        return frame.select("*", F.lit("own").alias("source"), F.lit(1).alias("score"),
                            F.lit("x").alias("shard"), F.lit(2).alias("pass"))
    return make
