"""Tests for scratch directory location and cleanup. A run may delete only directories it created."""

from pathlib import Path

from dnsrollup.files import HadoopPath
from dnsrollup.jobs.inputs import job_folder
from dnsrollup.plans.scratch import ScratchSpace, get_shared_root


def test_free_does_not_affect_other_scratch_spaces(spark):
    first_scratch = ScratchSpace(spark)
    second_scratch = ScratchSpace(spark)
    freed_df = first_scratch.materialize(spark.range(3), "rows")
    retained_df = second_scratch.materialize(freed_df, "rows")
    first_scratch.free()

    assert not any(HadoopPath(spark, file).exists() for file in freed_df.inputFiles())
    assert retained_df.count() == 3


def test_job_uses_temp_dir_only_without_output_dir(spark, tmp_path):
    temp_dir = Path(job_folder(spark, None, "job")).parent
    output_dir = Path(job_folder(spark, str(tmp_path), "job")).parent
    assert temp_dir.exists() and str(temp_dir.parent) == get_shared_root(spark)

    for path in (temp_dir, output_dir):
        HadoopPath(spark, str(path)).remove_temporary()
    assert not temp_dir.exists() and output_dir.exists()
