from threading import Barrier

from sidewise.operators.concurrency import run_concurrently
from sidewise.session import borrowed_setting
from tests.support import session_settings

CONFIG_KEY = "spark.sidewise.example"


def test_config_override_is_restored_or_unset_on_exit(spark):
    with session_settings(spark, {CONFIG_KEY: "own"}):
        with borrowed_setting(spark, CONFIG_KEY, "lent") as original_value:
            assert (original_value, spark.conf.get(CONFIG_KEY)) == ("own", "lent")
        assert spark.conf.get(CONFIG_KEY) == "own"
    with borrowed_setting(spark, CONFIG_KEY, "lent") as original_value:
        assert original_value is None
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_config_override_stays_active_until_last_thread_exits(spark):
    barrier = Barrier(2, timeout=60)

    def exit_first():
        with borrowed_setting(spark, CONFIG_KEY, "lent"):
            barrier.wait()
        barrier.wait()

    def exit_last():
        with borrowed_setting(spark, CONFIG_KEY, "lent") as original_value:
            barrier.wait()
            barrier.wait()
            return original_value, spark.conf.get(CONFIG_KEY)

    assert run_concurrently(spark, exit_first, exit_last)[1] == (None, "lent")
    assert spark.conf.get(CONFIG_KEY, None) is None
