"""Where jobs keep what later sessions need."""

from metalore.session import ensure_checkpoint_dir, scratch_path, state_path


def test_state_outlives_the_session_folder(spark):
    folder = ensure_checkpoint_dir(spark).rsplit("/", 1)[0]
    state, scratch = state_path(spark, "progress"), scratch_path(spark, "table")
    spark.sparkContext.setCheckpointDir(folder)  # What a new session does: a new folder inside the same one.
    assert state_path(spark, "progress") == state
    assert scratch_path(spark, "table") != scratch
