from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgervane.errors import JobError
from ledgervane.session import SHARED_DIR_ENV_VAR, checkpoint, get_shared_folder, staged
from ledgervane.sinks.warehouse import Warehouse


def make_unconfigured_session(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoints_and_default_warehouse_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_paths = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_paths
    assert Warehouse(spark).path.startswith(checkpoint_dir)


def test_staged_cleans_up_only_its_own_files_on_exit(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    with staged(spark.range(3)) as df:
        assert df.count() == 3 and len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert set(shared_dir.iterdir()) == existing_paths


def test_cluster_requires_configured_shared_dir():
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_folder(make_unconfigured_session("yarn"))


def test_local_mode_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    session = make_unconfigured_session("local[2]")
    session.conf["spark.sql.warehouse.dir"] = "/tables"
    monkeypatch.delenv(SHARED_DIR_ENV_VAR, raising=False)
    assert get_shared_folder(session) == "/tables/shared"
    monkeypatch.setenv(SHARED_DIR_ENV_VAR, "/named")
    assert get_shared_folder(session) == "/named"
