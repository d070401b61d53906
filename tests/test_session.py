from types import SimpleNamespace

import pytest

from starmart.errors import StarmartError
from starmart.session import run_concurrently, settings
from starmart.sources import files
from starmart.workspace import (
    make_scratch_folder,
    get_checkpoint_folder,
    spill,
    spilled,
)


def test_settings_are_restored_even_after_an_error(spark):
    unset_key = "spark.sql.variant.allowDuplicateKeys"
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), settings(
        spark, {unset_key: "true", partitions_key: "3"}
    ):
        assert spark.conf.get(partitions_key) == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_new_session_inherits_non_utc_test_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )


def test_run_concurrently_finishes_all_steps_and_propagates_job_group(spark):
    sc, job_groups = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                lambda: 1 / 0,
                lambda: job_groups.append(sc.getLocalProperty("spark.jobGroup.id")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]


def test_intermediate_tables_are_written_to_session_checkpoint_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert make_scratch_folder(spark, "a") != make_scratch_folder(spark, "a")
            spilled_df = spill(spark.range(3))
    assert all(path.startswith(tmp_path.as_uri()) for path in spilled_df.inputFiles())


def test_spilled_context_deletes_only_its_own_files_on_exit(spark):
    retained_df = spill(spark.range(2))
    with spilled(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
        temp_files = temp_df.inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 2


def test_checkpoint_folder_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StarmartError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
