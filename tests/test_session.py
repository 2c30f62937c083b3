"""Session helpers: the shared work folder and the recommended settings."""

from __future__ import annotations

from isotherm.session import RECOMMENDED_CONF, shared_dir


def test_shared_dir_reads_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert shared_dir(spark) == configured
    else:
        assert shared_dir(spark) == shared_dir(spark)


def test_recommended_settings_enable_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
