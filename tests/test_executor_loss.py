"""Test that query results are unaffected by repeated executor loss."""

import threading

import pytest

from tablelearn.plans import flight_jobs, market, movie_clusters, ratings, score_logs
from tests.support import assert_same_rows

NUM_EXECUTOR_LOSSES = 6
SECONDS_BETWEEN_LOSSES = 0.7


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        flight_jobs.airport_pagerank,
        market.logistic_elastic_net_weights,
        movie_clusters.movie_kmeans,
        ratings.column_cosine_sampled,
        score_logs.roc_curve,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, tiny_tables, query):
    expected = query(spark, tiny_tables).collect()
    finished = threading.Event()

    def inject_executor_losses():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not finished.wait(SECONDS_BETWEEN_LOSSES):
                simulate_executor_loss(spark)

    fault_injector = threading.Thread(target=inject_executor_losses)
    fault_injector.start()
    try:
        assert_same_rows(query(spark, tiny_tables).collect(), expected)
    finally:
        finished.set()
        fault_injector.join()
