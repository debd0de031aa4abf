from ridestack.sources import workspace


def test_run_dirs_are_fresh_and_under_the_shared_root(spark):
    root = workspace.shared_root(spark)
    a, b = workspace.new_run_dir(spark, "job"), workspace.new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_checkpoint_dir_is_reliable_and_shared(spark):
    folder = workspace.ensure_checkpoint_dir(spark)
    assert folder
    df = spark.range(10).checkpoint()
    assert df.count() == 10
