import time

from logtide.plans import metrics, metrics_sql
from tests.support import assert_matches_sql, losing_shuffle_output


def test_lost_shuffle_output_is_recomputed_and_session_remains_usable(spark):
    map_task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        map_task_runs.add(1)
        yield from batches

    def delay_batches(batches):
        time.sleep(0.5)
        yield from batches

    # Use more tasks than cores so that some start after the shuffle output is lost.
    shuffled = (
        spark.range(100, numPartitions=2)
        .mapInArrow(count_task_runs, "id long")
        .repartition(8, "id")
    )
    with losing_shuffle_output(spark):
        ids = sorted(
            row.id for row in shuffled.mapInArrow(delay_batches, "id long").collect()
        )
    assert ids == list(range(100)) and map_task_runs.value > 2
    # A result of this size is fetched through the executor's block manager.
    assert len(spark.range(500_000, numPartitions=1).toArrow()) == 500_000


def test_ranks_are_correct_when_every_job_loses_shuffle_output(spark, small_archive):
    with losing_shuffle_output(spark) as injected_failures:
        ranked = metrics.top_ips_by_window(spark, small_archive).toArrow()
    assert injected_failures
    assert_matches_sql(ranked, small_archive, metrics_sql.TOP_IPS_BY_WINDOW)
