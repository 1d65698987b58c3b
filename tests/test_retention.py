"""Runs expire only after their readers have left, and kept runs stay whole."""

import pytest

from billwise.sources.files import exists
from billwise.sources.retention import RunExpired, RunStore


def test_readers_finish_before_removal(spark, tmp_root):
    store = RunStore(spark, tmp_root)
    runs = [store.publish({"t": spark.range(n), "u": spark.range(1)}) for n in (1, 2, 3)]
    path = f"{store.root}/t/run={runs[0]}"
    with store.reading(runs[0]) as tables:
        assert store.expire(keep=2) == []
        assert store.available() == runs[1:]
        assert tables["t"].count() == 1 and list(tables) == ["t", "u"]
        with pytest.raises(RunExpired), store.reading(runs[0]):
            pass
        assert store.expire(keep=2) == [] and exists(spark, path)
    assert store.expire(keep=2) == [runs[0]] and not exists(spark, path)
    assert store.expire(keep=2) == []
    for run, n in zip(runs[1:], (2, 3)):
        with store.reading(run) as tables:
            assert tables["t"].count() == n


def test_unfinished_runs_are_neither_shown_nor_removed(spark, tmp_root):
    store = RunStore(spark, tmp_root)
    done = store.publish({"t": spark.range(1)})
    started = store.start()
    spark.range(5).write.parquet(store.path_of(started, "t"))
    assert store.expire(keep=1) == [] and store.available() == [done]
    with pytest.raises(RunExpired), store.reading(started):
        pass
    store.commit(started, ["t"])
    assert store.expire(keep=1) == [done] and store.available() == [started]
    with pytest.raises(ValueError):
        store.expire(keep=0)
