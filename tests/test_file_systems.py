"""Tests for non-local paths, using a Hadoop ViewFs mount table to simulate a cluster file system."""

import pytest

from tests.support import assert_matches_sql, price, read_reference_sql, write_inputs
from tianguis.jobs import JOBS
from tianguis.sources.files import HadoopFiles
from tianguis.sources.releases import (
    create_draft_release,
    get_latest_release,
    new_release,
)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` and yield its ``viewfs://`` URI."""
    mount_table = tmp_path.name.replace("_", "")
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./prices"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/prices"
    spark.conf.unset(link_key)


def test_each_new_release_is_published_to_latest_path(spark, tmp_path, mounted):
    fs = HadoopFiles(spark)
    for root in f"{tmp_path}/local", f"{mounted}/remote":
        with pytest.raises(FileNotFoundError):
            get_latest_release(spark, root)
        releases = {}
        for text in "first", "second":
            with new_release(spark, root) as folder:
                fs.write_text(f"{folder}/note", text)
            assert fs.read_text(f"{root}/latest/note") == text
            releases[text] = get_latest_release(spark, root)
        assert fs.read_text(f"{releases['first'].folder}/note") == "first"


def test_release_is_restored_after_crash_between_renames(spark, tmp_path):
    with new_release(spark, str(tmp_path)):
        pass
    release = get_latest_release(spark, str(tmp_path))
    HadoopFiles(spark).move(release.folder, f"{tmp_path}/releases/{release.id}")
    assert get_latest_release(spark, str(tmp_path)) == release
    create_draft_release(spark, str(tmp_path))
    assert (tmp_path / "latest/_RELEASE").read_text() == release.id


@pytest.mark.parametrize(
    "name", ["partition_replace", "fact_upsert", "stream_partition_refresh"]
)
def test_job_reads_and_writes_non_local_paths(spark, tmp_path, mounted, name):
    archive = [price("Cima", "2025-05-02", 9.0), price("Cima", "2025-06-02", 10.0)]
    scrapes = [price("Cima", "2025-06-04", 11.0)]
    data_dir = write_inputs(tmp_path / "in", raw_prices=archive, price_scrapes=scrapes)
    result_df = JOBS[name](spark, f"{mounted}/in", out_dir=f"{mounted}/out")
    assert_matches_sql(result_df, read_reference_sql(name), data_dir)
