"""Ordered publishing: wherever a run stops, the topic ends up the same."""

import pytest
from pyspark.sql import functions as F

from ratewise.sources import topic
from ratewise.sources.topic import publish_in_order, resume_point


@pytest.fixture
def payloads(spark):
    ids = [5, 1, 1, 1, 1, 9, 7, 3, 3, 8]
    return spark.createDataFrame([(i, f"m{i}") for i in ids], "review_id long, value string")


def messages(spark, path):
    rows = spark.read.parquet(f"{path}/records").orderBy("offset").collect()
    assert [r.offset for r in rows] == list(range(len(rows))) and {r.key for r in rows} == {None}
    return [r.value.decode() for r in rows]


WANT = ["m1", "m1", "m1", "m1", "m3", "m3", "m5", "m7", "m8", "m9"]


def test_stops_anywhere_give_the_same_topic(spark, payloads, tmp_path):
    for size in (1, 3, 100):
        path, sent = str(tmp_path / str(size)), []
        while n := publish_in_order(payloads, path, size, most_batches=1 if len(sent) < 3 else None):
            sent.append(n)
        assert sum(sent) == 10 and messages(spark, path) == WANT
    more = payloads.unionByName(spark.createDataFrame([(9, "m9"), (12, "m12")], payloads.schema))
    assert publish_in_order(more, path, 1) == 2
    assert messages(spark, path) == [*WANT, "m9", "m12"]


def test_a_run_that_dies_before_its_resume_point(spark, payloads, tmp_path, monkeypatch):
    """The records are written but the resume point isn't: the next run writes them again, over themselves."""
    path = str(tmp_path)
    publish_in_order(payloads, path, 4, most_batches=1)

    class Stop(Exception):
        pass

    def stop(*args):
        raise Stop

    with monkeypatch.context() as m:
        m.setattr(topic.F, "max", stop)
        with pytest.raises(Stop):
            publish_in_order(payloads, path, 4)
    assert len(messages(spark, path)) == 8 and resume_point(spark, path) == (4, 1, 4)
    assert publish_in_order(payloads, path, 4) == 6
    assert messages(spark, path) == WANT


def test_nothing_to_publish(spark, payloads, tmp_path):
    assert publish_in_order(payloads.where(F.lit(False)), str(tmp_path)) == 0
    assert resume_point(spark, str(tmp_path)) == (0, None, 0)
