"""Tests that Spark session tuning preserves user-supplied configuration."""

from shelfcast.session import (
    MAX_SHUFFLE_PARTITIONS,
    build_session,
    shuffle_partitions,
    configure_shuffle_partitions,
)
from tests.support import override_settings


def test_shuffle_partitions_scale_with_input_size_up_to_max():
    assert shuffle_partitions(2**20, cores=8) == 8
    assert shuffle_partitions(2**40, cores=4000) == 65_536
    assert shuffle_partitions(100 * 2**40, cores=4000) == MAX_SHUFFLE_PARTITIONS


def test_user_settings_are_not_overridden(spark):
    user_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    with override_settings(spark, user_settings):
        configure_shuffle_partitions(build_session(), 2**40)
        assert {name: spark.conf.get(name) for name in user_settings} == user_settings
        spark.conf.unset("spark.sql.shuffle.partitions")
        configure_shuffle_partitions(spark, 2**40)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "65536"
