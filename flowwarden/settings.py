"""Settings for all jobs. Each can be set through the environment variable ``FLOWWARDEN_<NAME>``."""

import ipaddress
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from typing import get_args

ENV_PREFIX = "FLOWWARDEN_"
CSV_DIALECTS = ("standard", "multiline", "raw")
_BOOLEAN_VALUES = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}
_MIN_VALUES = {
    "window_seconds": 1,
    "lateness_seconds": 0,
    "max_files_per_batch": 1,
    "replay_batches": 1,
    "training_partitions": 1,
    "chunk_seconds": 1,
    "chunks_kept": 1,
    "flow_timeout_seconds": 1,
}


class ConfigurationError(ValueError):
    """Raised when a setting is invalid or refers to a missing resource."""


@dataclass(frozen=True)
class Thresholds:
    """Minimum value of each window metric that triggers the corresponding rule."""

    portscan_ports: int = 50
    dos_flows: int = 200
    dos_pkts: int = 1000
    web_votes: int = 5
    bot_votes: int = 5
    hb_votes: int = 1
    infl_votes: int = 2


@dataclass(frozen=True)
class Settings:
    """All configurable settings for a deployment. The README describes each setting."""

    device_ip: str = "192.168.151.210"
    broker_ip: str | None = "192.168.150.137"

    capture_dir: str = "captures"
    csv_dir: str = "csv"
    csv_pattern: str = "*.csv"
    schema_path: str | None = None
    model_path: str | None = None
    state_dir: str = "state"
    output_dir: str | None = None

    db_url: str | None = None
    replay_db_url: str | None = None
    db_table: str = "ids_alerts"
    db_user: str | None = None
    db_password: str | None = field(default=None, repr=False)

    thresholds: Thresholds = Thresholds()
    window_seconds: int = 10
    lateness_seconds: int | None = None
    max_files_per_batch: int | None = None
    replay_batches: int = 3
    csv_dialect: str = "standard"
    strict_types: bool = False
    cwr_as_cwe: bool = False
    dictionary_names: bool = False
    training_partitions: int = 6

    chunk_seconds: int = 10
    chunks_kept: int = 120
    flow_timeout_seconds: int = 120

    log_level: str = "WARN"

    def __post_init__(self) -> None:
        for name, min_value in _MIN_VALUES.items():
            value = getattr(self, name)
            if value is not None and value < min_value:
                raise ConfigurationError(
                    f"{name} must be at least {min_value}, not {value}"
                )
        if self.csv_dialect not in CSV_DIALECTS:
            raise ConfigurationError(
                f"csv_dialect must be one of {', '.join(CSV_DIALECTS)}, not {self.csv_dialect!r}"
            )
        for host in self.capture_hosts:
            try:
                ipaddress.ip_address(host)
            except ValueError:
                raise ConfigurationError(
                    f"device_ip and broker_ip must be IP addresses, not {host!r}"
                ) from None

    @classmethod
    def from_env(cls, environ: Mapping[str, str] = os.environ) -> "Settings":
        """Read the settings from the environment. An empty value unsets an optional setting."""
        return _read_settings_group(cls, environ)

    @property
    def tables_dir(self) -> str:
        """The directory where commands store their tables."""
        return self.output_dir or self.state_dir

    @property
    def capture_hosts(self) -> list[str]:
        """The hosts whose traffic is captured: the device and, if configured, its broker."""
        return [host for host in (self.device_ip, self.broker_ip) if host]


def _read_settings_group(settings_cls: type, environ: Mapping[str, str]):
    values = {}
    for setting in fields(settings_cls):
        env_var = ENV_PREFIX + setting.name.upper()
        if is_dataclass(setting.type):
            values[setting.name] = _read_settings_group(setting.type, environ)
        elif env_var in environ:
            values[setting.name] = _parse_env_value(
                env_var, environ[env_var], setting.type
            )
    return settings_cls(**values)


def _parse_env_value(env_var: str, raw_value: str, annotation: type):
    value_type, *optional = get_args(annotation) or (annotation,)
    if not raw_value:
        if optional:
            return None
        raise ConfigurationError(f"{env_var} must not be empty")
    try:
        return (
            _BOOLEAN_VALUES[raw_value.lower()]
            if value_type is bool
            else value_type(raw_value)
        )
    except (KeyError, ValueError):
        raise ConfigurationError(
            f"{env_var} must be of type {value_type.__name__}, not {raw_value!r}"
        ) from None


DEFAULTS = Settings()
