"""Column expressions for the transport protocol, service and class of a flow or packet."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    nullifzero,
)

from flowwarden.functions.numbers import try_cast_integral
from flowwarden.schema import CLASSES, UNKNOWN_CLASS

TCP, UDP = 6, 17

# Destination ports that identify each service.
SERVICE_PORTS = {"http": (80, 443, 8080), "ftp": (21,), "ssh": (22,), "mqtt": (1883,)}


def is_tcp_or_udp() -> Column:
    """Check whether ``protocol`` is TCP or UDP, the only transports aggregated into flows."""
    return col("protocol").isin(TCP, UDP)


def is_service(service: str) -> Column:
    """Check whether a flow belongs to a service. ``udp`` matches on protocol, so it may overlap other services."""
    if service == "udp":
        return try_cast_integral("protocol") == UDP
    return col("dst_port").isin(*SERVICE_PORTS[service])


def service_counts(services: Sequence[str]) -> list[Column]:
    """Build a ``<service>_flows`` count aggregate for each service."""
    return [
        count_if(is_service(service)).alias(f"{service}_flows") for service in services
    ]


def class_name(number: Column, names: Sequence[str] = CLASSES) -> Column:
    """Map a zero-based class ID to its name, or to ``UNKNOWN`` if it is null or out of range."""
    return coalesce(get(lit(list(names)), number.try_cast("int")), lit(UNKNOWN_CLASS))


def class_id(name: Column) -> Column:
    """Map a class name to its index in ``CLASSES``, or to null if the name is unknown."""
    return (nullifzero(array_position(lit(list(CLASSES)), name)) - 1).cast("int")
