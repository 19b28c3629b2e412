"""Table schemas and the fixed values the packet monitor works with."""

from __future__ import annotations

from pyspark.sql import types as T

DIMENSIONS = ("src_ip", "protocol")
RULE_KINDS = ("topk", "devx", "bandh")

# How users may spell a dimension on the rule form, and what it means.
DIMENSION_SPELLINGS = {"src_ip": "src_ip", "IP": "src_ip", "protocol": "protocol", "Protocol": "protocol"}

# Message types of the always-on monitor, one per dimension.
MONITOR_TYPES = {"src_ip": "default_ip", "protocol": "default_pro"}

SIZE_TYPE = T.DecimalType(18, 6)

PACKET_FIELDS = ("packet_id", "ip_version", "src_ip", "dst_ip", "protocol", "size_kb")

PACKET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("ip_version", T.StringType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("size_kb", SIZE_TYPE),
    ]
)

LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("param", T.DoubleType()),
        T.StructField("window_s", T.IntegerType()),
        T.StructField("slide_s", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("cancelled_at", T.TimestampType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("volume_kb", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# The traffic simulator's default profile: values and weights in the order it
# lists them.  Zero weights and repeated values are kept here as written;
# profile normalization drops and merges them.
DEFAULT_PROTOCOLS = ["HTTP", "SMTP", "TCP", "UDP", "SNMP", "FTP", "BGP", "BGP", "DHCP", "SSH"]
DEFAULT_PROTOCOL_WEIGHTS = [0.05, 0.0, 0.45, 0.2, 0.1, 0.2, 0.0, 0.0, 0.0, 0.0]
DEFAULT_SIZE_WIDTHS_KB = [100.0, 200.0]
DEFAULT_SIZE_WEIGHTS = [0.7, 0.3]
DEFAULT_ADDRESSES = [
    "172.16.254.1", "255.255.255.128", "192.168.0.0", "172.16.0.0", "172.16.254.1",
    "255.255.128.0", "216.3.128.12", "24.60.91.16", "1.40.215.65", "23.129.64.104",
]
DEFAULT_ADDRESS_WEIGHTS = [0.1, 0.3, 0.05, 0.05, 0.1, 0.1, 0.04, 0.06, 0.1, 0.1]
DEFAULT_BANDWIDTH_MB_S = 0.5
IP_VERSIONS = ["ipv4", "ipv6"]

KB_PER_MB = 1024
