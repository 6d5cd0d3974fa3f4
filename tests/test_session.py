"""Session settings that jobs make sure of."""

from timefeat import session

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_get_small_partitions_unless_the_cluster_sets_their_size(spark):
    fresh = spark.newSession()
    fresh.conf.unset(SIZE)
    session.prepare(fresh)
    assert fresh.conf.get(SIZE) == session.PARTITION_SIZE
    fresh.conf.set(SIZE, "32m")
    session.prepare(fresh)
    assert fresh.conf.get(SIZE) == "32m"
