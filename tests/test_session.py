"""Session helpers: the shared checkpoint folder and per-run folders."""

from tickflow.session import build_session, checkpoint_root, run_folder, use_utc


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_use_utc_pins_the_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_build_session_returns_the_running_session(spark):
    assert build_session() is spark or build_session().sparkContext is spark.sparkContext
