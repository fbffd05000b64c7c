"""Output folders live under the session's shared checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from riskforge.sources.workspace import checkpoint_dir, new_output_dir


def test_outputs_go_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    a = new_output_dir(spark, "table")
    b = new_output_dir(spark, "table")
    assert a.startswith(f"{base}/riskforge/table/") and b.startswith(f"{base}/riskforge/table/")
    assert a != b


def test_explicit_base_wins(spark, tmp_path):
    assert new_output_dir(spark, "t", str(tmp_path)).startswith(f"{tmp_path}/t/")
