"""Tests for settings parsing, validation and Spark session configuration."""

from types import SimpleNamespace

import pytest

from flowwarden.session import set_defaults, starting_stream
from flowwarden.settings import DEFAULTS, ConfigurationError, Settings, Thresholds
from flowwarden.workspace import get_shared_folder


def test_from_env_uses_defaults_without_prefixed_variables():
    assert Settings.from_env({"DEVICE_IP": "not ours"}) == DEFAULTS


def test_from_env_parses_values_by_type():
    env_vars = {
        "DEVICE_IP": "::1",
        "BROKER_IP": "",
        "DOS_PKTS": "7",
        "STRICT_TYPES": "Yes",
        "LATENESS_SECONDS": "0",
    }
    settings = Settings.from_env(
        {f"FLOWWARDEN_{name}": value for name, value in env_vars.items()}
    )
    assert settings == Settings(
        device_ip="::1",
        broker_ip=None,
        thresholds=Thresholds(dos_pkts=7),
        strict_types=True,
        lateness_seconds=0,
    )
    assert settings.capture_hosts == ["::1"]


@pytest.mark.parametrize(
    ("name", "value", "complaint"),
    [
        ("DOS_FLOWS", "many", "must be of type int"),
        ("STRICT_TYPES", "perhaps", "must be of type bool"),
        ("CSV_DIALECT", "tabs", "must be one of"),
        ("CSV_DIR", "", "must not be empty"),
        ("WINDOW_SECONDS", "0", "at least 1"),
        ("LATENESS_SECONDS", "-1", "at least 0"),
        ("DEVICE_IP", "$192.168.0.1", "must be IP addresses"),
        ("BROKER_IP", "broker.example", "must be IP addresses"),
    ],
)
def test_invalid_setting_raises_configuration_error(name, value, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        Settings.from_env({f"FLOWWARDEN_{name}": value})


def test_repr_omits_password():
    # Dummy password, not a real credential.
    assert "made-up" not in repr(Settings(db_password="made-up"))


def test_set_defaults_preserves_existing_session_config(spark):
    session = spark.newSession()
    set_defaults(
        session,
        {"spark.sql.shuffle.partitions": "99", "spark.sql.codegen.maxFields": "99"},
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("spark.sql.codegen.maxFields") == "99"


def test_stream_defaults_are_reverted_on_exit(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with starting_stream(session):
        assert session.conf.getAll.items() > original_conf.items()
    assert session.conf.getAll == original_conf


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
