from types import SimpleNamespace

import pytest

from branchvoice import session


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    (tmp_path / "someone else's").mkdir()
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    isolated_spark.conf.set(session.CHECKPOINT_DIR, str(tmp_path))
    with session.scratch_space(isolated_spark):
        assert session.materialize_as_parquet(isolated_spark.range(5)).count() == 5
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
