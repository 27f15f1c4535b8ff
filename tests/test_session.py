"""Folders for intermediate data end with the step that needed them."""

from __future__ import annotations

import pytest

from skyledger.session import drop_scratch, folder_names, scratch_ends_here, scratch_path, stored


def test_scratch_of_a_block_is_deleted(spark):
    outside = scratch_path(spark, "outside")
    with pytest.raises(KeyError), scratch_ends_here(spark):
        inner = stored(spark.range(5), "inner").inputFiles()[0].rsplit("/", 1)[0]
        with scratch_ends_here(spark):
            stored(spark.range(3), "innermost").write.parquet(outside)
        assert len(folder_names(spark, inner)) > 0
        raise KeyError
    assert folder_names(spark, inner) == []
    assert spark.read.parquet(outside).count() == 3
    drop_scratch(spark, outside)
    assert folder_names(spark, outside) == []
    with pytest.raises(ValueError):
        drop_scratch(spark, outside)
