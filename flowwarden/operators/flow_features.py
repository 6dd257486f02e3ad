"""Flow feature families, defined as a two-stage SQL aggregation that ``flows.assemble_flows`` runs.

*Partials* are partial aggregates over packets: sums, minima, maxima and earliest values. They merge in any order,
so they are computed per short time slice of each conversation direction. *Columns* are final aggregates over the
slices of one flow. Besides their family's partials, they can reference these slice columns:

``packets``, ``bytes``, ``first``, ``last``
    the packet count, total packet length, and first and last timestamps in microseconds;
``forward``
    whether the slice's packets come from the endpoint that initiated the flow;
``pause``, ``side_pause``
    microseconds since the last packet in an earlier slice of the flow or direction, respectively. Null for the
    first slice; ``pause`` is also null for the direction that starts second within a slice.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

# A gap longer than this is an idle period.
IDLE_SECONDS = 5
# A bulk transfer is BULK_PACKETS or more consecutive data packets from one endpoint, at most BULK_GAP_SECONDS apart.
BULK_PACKETS = 4
BULK_GAP_SECONDS = 1

# TCP flag bitmasks, keyed by the column that counts the flag.
FLAG_BITS = {
    "fin_flag_cnt": 1,
    "syn_flag_cnt": 2,
    "rst_flag_cnt": 4,
    "psh_flag_cnt": 8,
    "ack_flag_cnt": 16,
    "urg_flag_cnt": 32,
    "ece_flag_cnt": 64,
    "cwr_flag_count": 128,
}


class PartialAggregate(NamedTuple):
    """A per-packet SQL expression and its merge function: ``sum``, ``min``, ``max`` or ``earliest``."""

    merge: str
    value: str


@dataclass(frozen=True)
class Family:
    """A group of related features and the slice-level inputs they require. ``|`` merges two families."""

    columns: dict[str, str]
    partials: dict[str, PartialAggregate] = field(default_factory=dict)
    needs_idle_periods: bool = False
    needs_gaps: bool = False
    needs_bulks: bool = False

    def __or__(self, other: "Family") -> "Family":
        return Family(
            **{name: value | getattr(other, name) for name, value in vars(self).items()}
        )


_ALL = "true"
_FORWARD = "forward"
_BACKWARD = "NOT forward"
_DIRECTIONS = {"fwd": _FORWARD, "bwd": _BACKWARD}
_IDLE_CONDITION = f"pause > {IDLE_SECONDS}e6"


def _aggregate_sql(condition: str, function: str, value: str) -> str:
    """Build SQL that aggregates a flow's slices matching ``condition``, defaulting to 0 if there are no values."""
    return f"coalesce({function}(if({condition}, {value}, NULL)), 0)"


def _duration_sql(condition: str) -> str:
    return f"({_aggregate_sql(condition, 'max', 'last')} - {_aggregate_sql(condition, 'min', 'first')})"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0d)"


def _square_sql(value: str) -> str:
    return f"(CAST({value} AS decimal(19, 0)) * {value})"


def _variance_sql(count: str, total: str, squares: str) -> str:
    """Build SQL for population variance. The subtraction uses exact integer arithmetic to avoid precision loss."""
    return _ratio_sql(
        f"{count} * {squares} - {_square_sql(total)}", f"power({count}, 2)"
    )


def _duration_statistics(
    prefix: str, count: str, total: str, squares: str, least: str, most: str
) -> dict[str, str]:
    stats_micros = {
        "max": most,
        "min": least,
        "mean": _ratio_sql(total, count),
        "std": f"sqrt({_variance_sql(count, total, squares)})",
    }
    return {
        f"{prefix}_{statistic}": f"{value} / 1e6"
        for statistic, value in stats_micros.items()
    }


def _length_statistics(
    prefix: str, condition: str, *, with_variance: bool = False
) -> dict[str, str]:
    count = _aggregate_sql(condition, "sum", "lengths")
    total = _aggregate_sql(condition, "sum", "bytes")
    variance = _variance_sql(
        count, total, _aggregate_sql(condition, "sum", "length_squares")
    )
    statistics = {
        f"{prefix}_max": _aggregate_sql(condition, "max", "longest"),
        f"{prefix}_min": _aggregate_sql(condition, "min", "shortest"),
        f"{prefix}_mean": _ratio_sql(total, count),
        f"{prefix}_std": f"sqrt({variance})",
    }
    return statistics | ({f"{prefix}_var": variance} if with_variance else {})


def _gap_statistics(
    prefix: str, condition: str, gap_prefix: str, pause: str
) -> dict[str, str]:
    """Build inter-arrival time statistics from the gaps within slices and the pauses between them."""
    return _duration_statistics(
        prefix,
        count=f"greatest({_aggregate_sql(condition, 'sum', 'packets')} - 1, 0)",
        total=_duration_sql(condition),
        squares=_aggregate_sql(
            condition,
            "sum",
            f"coalesce({_square_sql(pause)}, 0) + coalesce({gap_prefix}_squares, 0)",
        ),
        least=_aggregate_sql(condition, "min", f"least({gap_prefix}_min, {pause})"),
        most=_aggregate_sql(condition, "max", f"greatest({gap_prefix}_max, {pause})"),
    )


def _period_statistics(prefix: str, condition: str, duration: str) -> dict[str, str]:
    return _duration_statistics(
        prefix,
        count=_aggregate_sql(condition, "count", duration),
        total=_aggregate_sql(condition, "sum", duration),
        squares=_aggregate_sql(condition, "sum", _square_sql(duration)),
        least=_aggregate_sql(condition, "min", duration),
        most=_aggregate_sql(condition, "max", duration),
    )


def _mean_length_sql(condition: str) -> str:
    return _ratio_sql(
        _aggregate_sql(condition, "sum", "bytes"),
        _aggregate_sql(condition, "sum", "lengths"),
    )


def _per_second_sql(condition: str, column: str) -> str:
    return _ratio_sql(
        _aggregate_sql(condition, "sum", column), f"{_duration_sql(_ALL)} / 1e6"
    )


def _bulk_averages(side: str, condition: str) -> dict[str, str]:
    bulk_count, packet_count, payload_bytes, duration_micros = (
        _aggregate_sql(condition, "sum", f"bulk_{name}")
        for name in ("count", "packets", "bytes", "micros")
    )
    return {
        f"{side}_byts_b_avg": _ratio_sql(payload_bytes, bulk_count),
        f"{side}_pkts_b_avg": _ratio_sql(packet_count, bulk_count),
        f"{side}_blk_rate_avg": _ratio_sql(payload_bytes, f"{duration_micros} / 1e6"),
    }


TOTALS = Family(
    {
        "flow_duration": f"{_duration_sql(_ALL)} / 1e6",
        **{
            f"tot_{side}_pkts": _aggregate_sql(condition, "sum", "packets")
            for side, condition in _DIRECTIONS.items()
        },
        **{
            f"totlen_{side}_pkts": _aggregate_sql(condition, "sum", "bytes")
            for side, condition in _DIRECTIONS.items()
        },
    }
)

# Packet and segment sizes are IP lengths, except the minimum segment size, which counts only the headers.
SIZES = Family(
    {
        **_length_statistics("pkt_len", _ALL, with_variance=True),
        **_length_statistics("fwd_pkt_len", _FORWARD),
        **_length_statistics("bwd_pkt_len", _BACKWARD),
        "fwd_header_len": _aggregate_sql(_FORWARD, "sum", "header_bytes"),
        "bwd_header_len": _aggregate_sql(_BACKWARD, "sum", "header_bytes"),
        "fwd_act_data_pkts": _aggregate_sql(_FORWARD, "sum", "data_packets"),
        "down_up_ratio": _ratio_sql(
            _aggregate_sql(_BACKWARD, "sum", "packets"),
            _aggregate_sql(_FORWARD, "sum", "packets"),
        ),
        "pkt_size_avg": _mean_length_sql(_ALL),
        "fwd_seg_size_avg": _mean_length_sql(_FORWARD),
        "bwd_seg_size_avg": _mean_length_sql(_BACKWARD),
        "fwd_seg_size_min": _aggregate_sql(_FORWARD, "min", "shortest_header"),
    },
    partials={
        "lengths": PartialAggregate("sum", "int(length IS NOT NULL)"),
        "length_squares": PartialAggregate(
            "sum", "CAST(bigint(length) * length AS decimal(19, 0))"
        ),
        "shortest": PartialAggregate("min", "length"),
        "longest": PartialAggregate("max", "length"),
        "header_bytes": PartialAggregate("sum", "header_len"),
        "shortest_header": PartialAggregate("min", "header_len"),
        "data_packets": PartialAggregate("sum", "int(payload_len > 0)"),
    },
)

TIMING = Family(
    {
        "flow_byts_s": _per_second_sql(_ALL, "bytes"),
        "flow_pkts_s": _per_second_sql(_ALL, "packets"),
        "fwd_pkts_s": _per_second_sql(_FORWARD, "packets"),
        "bwd_pkts_s": _per_second_sql(_BACKWARD, "packets"),
        **_gap_statistics("flow_iat", _ALL, "gap", "pause"),
        "fwd_iat_tot": f"{_duration_sql(_FORWARD)} / 1e6",
        **_gap_statistics("fwd_iat", _FORWARD, "side_gap", "side_pause"),
        "bwd_iat_tot": f"{_duration_sql(_BACKWARD)} / 1e6",
        **_gap_statistics("bwd_iat", _BACKWARD, "side_gap", "side_pause"),
    },
    needs_gaps=True,
)

FLAGS = Family(
    {
        **{flag: _aggregate_sql(_ALL, "sum", flag) for flag in FLAG_BITS},
        **{
            f"{side}_{flag}_flags": _aggregate_sql(condition, "sum", f"{flag}_flag_cnt")
            for flag in ("psh", "urg")
            for side, condition in _DIRECTIONS.items()
        },
        **{
            f"init_{side}_win_byts": f"coalesce(min_by(first_window, if({condition}, first, NULL)), 0)"
            for side, condition in _DIRECTIONS.items()
        },
    },
    partials={
        **{
            flag: PartialAggregate("sum", f"int(tcp_flags & {bit} != 0)")
            for flag, bit in FLAG_BITS.items()
        },
        "first_window": PartialAggregate("earliest", "win"),
    },
)

# The last slice of an active period stores the period's duration in active_micros.
ACTIVITY = Family(
    {
        "active_periods": "count(active_micros)",
        **_period_statistics("active", _ALL, "active_micros"),
        **_period_statistics("idle", _IDLE_CONDITION, "pause"),
    },
    needs_idle_periods=True,
)

# A subflow is an active period. Subflow features are the flow's totals divided by the subflow count, rounded down.
BULKS_AND_SUBFLOWS = Family(
    {
        **_bulk_averages("fwd", _FORWARD),
        **_bulk_averages("bwd", _BACKWARD),
        **{
            f"subflow_{side}_{unit}": f"{_aggregate_sql(condition, 'sum', column)} div (count_if({_IDLE_CONDITION}) + 1)"
            for unit, column in (("pkts", "packets"), ("byts", "bytes"))
            for side, condition in _DIRECTIONS.items()
        },
    },
    needs_idle_periods=True,
    needs_bulks=True,
)

ALL_FEATURES = TOTALS | SIZES | TIMING | FLAGS | ACTIVITY | BULKS_AND_SUBFLOWS
