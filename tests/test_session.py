"""The shared checkpoint folder is read from the session."""

from tradelens.session import checkpoint_root, new_scratch_path


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_scratch_path(spark, "x"), new_scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/x-")
