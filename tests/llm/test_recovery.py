import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks held by the executors."""
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_same_rows_after_executor_loss(spark, name):
    texts = [generate_text(80, n % 30) + " again" * (n // 40) for n in range(60)]
    docs = documents(spark, texts, lang=["north"] * 60).repartition(4)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    rows_before = sorted(result.collect())
    simulate_executor_loss(spark)
    assert rows_before and sorted(result.collect()) == rows_before
