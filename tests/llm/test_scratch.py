from contextlib import ExitStack

from panelcast.llm import scratch


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_value = spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF)
    with ExitStack() as stack:
        with scratch._shuffle_cleanup_enabled(spark):
            stack.enter_context(scratch._shuffle_cleanup_enabled(spark))
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == original_value == "false"
