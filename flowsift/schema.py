"""Names shared by every job: the flow features, the traffic classes and the label rules."""

from __future__ import annotations

import re

# The 45 numeric flow-window features, in the canonical capture header order,
# named from their header names (lower case, other characters turned into "_").
FEATURES: tuple[str, ...] = (
    "header_length", "protocol_type", "duration", "rate", "srate", "drate",
    "fin_flag_number", "syn_flag_number", "rst_flag_number", "psh_flag_number",
    "ack_flag_number", "ece_flag_number", "cwr_flag_number",
    "ack_count", "syn_count", "fin_count", "rst_count",
    "http", "https", "dns", "telnet", "smtp", "ssh", "irc", "tcp", "udp",
    "dhcp", "arp", "icmp", "igmp", "ipv", "llc",
    "tot_sum", "min", "max", "avg", "std", "tot_size", "iat",
    "number", "magnitue", "radius", "covariance", "variance", "weight",
)

# Row identity of a landed flow line.
KEYS: tuple[str, ...] = ("file_id", "line_no")

# Category rules: the first name contained in the capture file name wins,
# so MQTT-DDoS-* files are MQTT and TCP_IP-DoS-* files are DoS.
CATEGORY_RULES: tuple[str, ...] = ("Benign", "Spoofing", "Recon", "MQTT", "DDoS", "DoS")
UNKNOWN_CATEGORY = "Unknown"

# The six traffic classes in sorted (binary string) order: class index order.
CLASSES: tuple[str, ...] = ("Benign", "DDoS", "DoS", "MQTT", "Recon", "Spoofing")

# Class order used by the fold summaries.
SUMMARY_CLASS_ORDER: tuple[str, ...] = ("Benign", "Spoofing", "Recon", "MQTT", "DoS", "DDoS")

# Capture file names end in this suffix; the attack type is the name without it.
CAPTURE_SUFFIX = "_train.pcap.csv"

# Features audited for label leakage.
AUDITED_FEATURES: tuple[str, ...] = ("number", "magnitue", "radius", "covariance", "variance", "weight")

# Features with special treatment during cleaning.
DROPPED_FEATURE = "header_length"
PROTOCOL_FEATURE = "protocol_type"
CLIPPED_FEATURE = "iat"

# The 43 features that remain numeric after cleaning (protocol becomes indicators).
CLEAN_FEATURES: tuple[str, ...] = tuple(
    f for f in FEATURES if f not in (DROPPED_FEATURE, PROTOCOL_FEATURE)
)

INDICATOR_PREFIX = "Proto_"

# Model names of the training job.
MODEL_NAMES: tuple[str, ...] = ("SGD", "RF", "LSTM")

DEFAULT_SEED = 42

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def column_name_for_header(name: str) -> str:
    """Column name of a capture header name: lower case, runs of other characters become '_'."""
    return _NON_ALNUM.sub("_", name.lower())


def metric_column(cls: str, metric: str) -> str:
    """Column name of a per-class metric in result tables, e.g. ('DDoS', 'F1') -> 'ddos_f1'."""
    return f"{cls.lower()}_{metric.lower()}"


RESULT_METRICS: tuple[str, ...] = ("Precision", "Recall", "F1")

RESULT_COLUMNS: tuple[str, ...] = (
    ("macro_f1", "weighted_f1")
    + tuple(metric_column(c, m) for c in CLASSES for m in RESULT_METRICS)
)
