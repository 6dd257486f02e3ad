"""Schemas and constants for flow records, model features, traffic classes, alerts and input tables."""

from dataclasses import fields

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flowwarden.settings import Thresholds

# The 82 columns of a flow record, in the order in which the flow extractor writes them.
RECORD_COLUMNS = tuple("""
    src_ip dst_ip src_port dst_port protocol timestamp
    flow_duration flow_byts_s flow_pkts_s fwd_pkts_s bwd_pkts_s
    tot_fwd_pkts tot_bwd_pkts totlen_fwd_pkts totlen_bwd_pkts
    fwd_pkt_len_max fwd_pkt_len_min fwd_pkt_len_mean fwd_pkt_len_std
    bwd_pkt_len_max bwd_pkt_len_min bwd_pkt_len_mean bwd_pkt_len_std
    pkt_len_max pkt_len_min pkt_len_mean pkt_len_std pkt_len_var
    fwd_header_len bwd_header_len fwd_seg_size_min fwd_act_data_pkts
    flow_iat_mean flow_iat_max flow_iat_min flow_iat_std
    fwd_iat_tot fwd_iat_max fwd_iat_min fwd_iat_mean fwd_iat_std
    bwd_iat_tot bwd_iat_max bwd_iat_min bwd_iat_mean bwd_iat_std
    fwd_psh_flags bwd_psh_flags fwd_urg_flags bwd_urg_flags
    fin_flag_cnt syn_flag_cnt rst_flag_cnt psh_flag_cnt ack_flag_cnt urg_flag_cnt ece_flag_cnt
    down_up_ratio pkt_size_avg init_fwd_win_byts init_bwd_win_byts
    active_max active_min active_mean active_std idle_max idle_min idle_mean idle_std
    fwd_byts_b_avg fwd_pkts_b_avg bwd_byts_b_avg bwd_pkts_b_avg fwd_blk_rate_avg bwd_blk_rate_avg
    fwd_seg_size_avg bwd_seg_size_avg cwr_flag_count
    subflow_fwd_pkts subflow_bwd_pkts subflow_fwd_byts subflow_bwd_byts
    """.split())

# String and integer record columns. All other columns are doubles.
STRING_COLUMNS = ("src_ip", "dst_ip", "timestamp")
INTEGER_COLUMNS = tuple("""
    src_port dst_port protocol tot_fwd_pkts tot_bwd_pkts totlen_fwd_pkts totlen_bwd_pkts
    fwd_pkt_len_max fwd_pkt_len_min bwd_pkt_len_max bwd_pkt_len_min pkt_len_max pkt_len_min
    fwd_header_len bwd_header_len fwd_seg_size_min fwd_act_data_pkts
    fwd_psh_flags bwd_psh_flags fwd_urg_flags bwd_urg_flags
    fin_flag_cnt syn_flag_cnt rst_flag_cnt psh_flag_cnt ack_flag_cnt urg_flag_cnt ece_flag_cnt
    init_fwd_win_byts init_bwd_win_byts cwr_flag_count
    subflow_fwd_pkts subflow_bwd_pkts subflow_fwd_byts subflow_bwd_byts
    """.split())

# Double columns that are 0 in short, unidirectional flows, so they are inferred as integers from a small sample.
INFERRED_INTEGER_COLUMNS = tuple("""
    bwd_pkt_len_mean bwd_iat_tot bwd_iat_max bwd_iat_min bwd_iat_mean bwd_iat_std
    active_max active_min active_mean active_std idle_max idle_min idle_mean idle_std
    bwd_byts_b_avg bwd_pkts_b_avg bwd_blk_rate_avg bwd_seg_size_avg
    """.split())

# The classifier's 72 features, in vector order. Only files with title-case headers have a cwe_flag_count column.
FEATURES = tuple("""
    dst_port protocol flow_duration tot_fwd_pkts tot_bwd_pkts totlen_fwd_pkts totlen_bwd_pkts
    fwd_pkt_len_max fwd_pkt_len_min fwd_pkt_len_mean fwd_pkt_len_std
    bwd_pkt_len_max bwd_pkt_len_min bwd_pkt_len_mean bwd_pkt_len_std
    flow_byts_s flow_pkts_s flow_iat_mean flow_iat_std flow_iat_max flow_iat_min
    fwd_iat_tot fwd_iat_mean fwd_iat_std fwd_iat_max fwd_iat_min
    bwd_iat_tot bwd_iat_mean bwd_iat_std bwd_iat_max bwd_iat_min
    fwd_psh_flags bwd_psh_flags fwd_urg_flags bwd_urg_flags fwd_header_len bwd_header_len
    fwd_pkts_s bwd_pkts_s pkt_len_min pkt_len_max pkt_len_mean pkt_len_std pkt_len_var
    fin_flag_cnt syn_flag_cnt rst_flag_cnt psh_flag_cnt ack_flag_cnt urg_flag_cnt cwe_flag_count ece_flag_cnt
    down_up_ratio pkt_size_avg fwd_seg_size_avg fwd_byts_b_avg bwd_byts_b_avg
    subflow_fwd_pkts subflow_fwd_byts subflow_bwd_pkts subflow_bwd_byts
    init_fwd_win_byts init_bwd_win_byts fwd_act_data_pkts
    active_mean active_std active_max active_min idle_mean idle_std idle_max idle_min
    """.split())

# Traffic class labels. Each label's index is its class ID.
CLASSES = (
    "BENIGN",
    "DoS_Hulk",
    "PortScan",
    "DDoS",
    "DoS_GoldenEye",
    "FTP_Patator",
    "SSH_Patator",
    "DoS_slowloris",
    "DoS_Slowhttptest",
    "Bot",
    "Web_Attack_Brute_Force",
    "Web_Attack_XSS",
    "Web_Attack_SQL_Injection",
    "Infiltration",
    "Heartbleed",
    "DoS_UDP_Flood",
)
BENIGN = CLASSES[0]
ATTACK_CLASSES = CLASSES[1:]
UNKNOWN_CLASS = "UNKNOWN"

# Maps each per-window vote measure to the class whose flows it counts.
VOTE_MEASURES = {
    "bot_votes": "Bot",
    "web_bf_votes": "Web_Attack_Brute_Force",
    "web_xss_votes": "Web_Attack_XSS",
    "web_sql_votes": "Web_Attack_SQL_Injection",
    "infiltration_votes": "Infiltration",
    "heartbleed_votes": "Heartbleed",
}
RATE_MEASURES = ("flow_count", "pkt_count", "unique_dst_ports")
WINDOW_SERVICES = ("http", "udp", "ftp", "ssh")
MEASURES = (
    *RATE_MEASURES,
    *(f"{service}_flows" for service in WINDOW_SERVICES),
    *VOTE_MEASURES,
)

# Natural key of an alert, shared by all of its stored versions.
ALERT_KEY = ("window_start", "src_ip", "dst_ip")


def _build_record_schema(integer_columns: tuple[str, ...]) -> StructType:
    column_types = dict.fromkeys(STRING_COLUMNS, StringType()) | dict.fromkeys(
        integer_columns, IntegerType()
    )
    return StructType(
        [
            StructField(name, column_types.get(name, DoubleType()))
            for name in RECORD_COLUMNS
        ]
    )


RECORD_SCHEMA = _build_record_schema(INTEGER_COLUMNS)
NARROW_RECORD_SCHEMA = _build_record_schema(INTEGER_COLUMNS + INFERRED_INTEGER_COLUMNS)
# Matches the schema file bundled with the detector.
STANDARD_SCHEMA = StructType(
    [
        StructField(field.name, TimestampType()) if field.name == "timestamp" else field
        for field in NARROW_RECORD_SCHEMA
    ]
)

ALERT_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType(), nullable=False),
        StructField("window_end", TimestampNTZType(), nullable=False),
        StructField("src_ip", StringType(), nullable=False),
        StructField("dst_ip", StringType(), nullable=False),
        StructField("rule_label_id", IntegerType(), nullable=False),
        StructField("rule_attack_name", StringType(), nullable=False),
        *(
            StructField(name, LongType(), nullable=name != "flow_count")
            for name in MEASURES
        ),
    ]
)
ALERT_COLUMNS = tuple(ALERT_SCHEMA.names)
STORED_ALERT_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        *ALERT_SCHEMA,
        StructField("inserted_at", TimestampNTZType(), nullable=False),
    ]
)


def _build_fields(data_type: type[DataType], *names: str) -> list[StructField]:
    return [StructField(name, data_type()) for name in names]


PACKET_SCHEMA = StructType(
    _build_fields(LongType, "packet_id")
    + _build_fields(TimestampNTZType, "ts")
    + [
        RECORD_SCHEMA[name]
        for name in ("src_ip", "src_port", "dst_ip", "dst_port", "protocol")
    ]
    + _build_fields(
        IntegerType, "length", "header_len", "payload_len", "tcp_flags", "win"
    )
)
_FILE_FIELDS = _build_fields(StringType, "file_name") + _build_fields(
    TimestampNTZType, "modified_at"
)

# Schemas of the input tables read by the jobs in ``plans``, keyed by table name.
TABLE_SCHEMAS = {
    "packets": PACKET_SCHEMA,
    "flows": StructType(
        [
            *_build_fields(LongType, "flow_id"),
            *_build_fields(TimestampNTZType, "arrived_at"),
            *RECORD_SCHEMA,
        ]
    ),
    "labeled_flows": StructType(
        _build_fields(LongType, "record_id")
        + [
            (
                StructField("timestamp", TimestampNTZType())
                if field.name == "timestamp"
                else field
            )
            for field in RECORD_SCHEMA
        ]
        + _build_fields(StringType, "label")
    ),
    "alert_log": STORED_ALERT_SCHEMA,
    "csv_files": StructType(_FILE_FIELDS + _build_fields(StringType, "content")),
    "capture_files": StructType(_FILE_FIELDS + _build_fields(BinaryType, "content")),
    "device_settings": StructType(
        _build_fields(StringType, "device_ip", "broker_ip")
        + _build_fields(
            IntegerType, *(threshold.name for threshold in fields(Thresholds))
        )
    ),
}
