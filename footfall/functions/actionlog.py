"""Field layout and per-field rules of the ``~``-separated action log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.strings import is_missing

# The 27 positional fields of one action-log line, in order.
ACTION_LOG_FIELDS = [
    "id", "remote_addr", "request_time", "log_version", "start_time", "end_time",
    "region", "product_id", "hardware", "os", "soft", "active_user",
    "active_organization", "active_type", "passive_object", "passive_type",
    "from_product", "from_pos", "company", "action_title", "action_type",
    "request", "request_param", "group_type", "group", "result_flag", "result",
]
FIELD_COUNT = len(ACTION_LOG_FIELDS)

# Business constants of the dashboard.
KEEP_WHOLE_PRODUCT = "1213"        # the one raw product id that is never shortened
CLICK_PRODUCT = "1214"             # product assigned to click-marker records
DEFAULT_CLICK_COMPANY = "yk_click"  # company value that marks click records
WEB_ACTION = "sys_200001"          # web actions: the device is the signed-in user

# Device markers inside the hardware and os strings.
DEVICE_MARKER = "deviceId:"
DEVICE_WORD = "deviceId"
IMEI_MARKER = "nDeviceId(IMEI):"
WINDOWS = "Windows"


def split_line(line: Column) -> Column:
    """All ``~``-separated fields of a line, empty ones included (no quoting)."""
    return F.split(line, "~", -1)


def pad_left(parts: Column) -> Column:
    """Pad a field array on the left with empty strings up to 27 fields."""
    missing = F.greatest(F.lit(FIELD_COUNT) - F.size(parts), F.lit(0))
    return F.concat(F.array_repeat(F.lit(""), missing), parts)


def normalize_product(product_id: Column, company: Column,
                      click_company: str = DEFAULT_CLICK_COMPANY) -> Column:
    """Dashboard product id: click records become 1214, long ids keep 3 characters."""
    return (
        F.when(company == F.lit(click_company), F.lit(CLICK_PRODUCT))
        .when((F.char_length(product_id) > 2) & (product_id != KEEP_WHOLE_PRODUCT),
              F.substring(product_id, 1, 3))
        .otherwise(product_id)
    )


def value_after(text: Column, marker: str) -> Column:
    """Text after the first ``marker`` up to the next comma or the end; null if absent."""
    pos = F.instr(text, marker)
    rest = F.substring(text, pos + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(pos > 0, F.substring_index(rest, ",", 1))


def raw_device(hardware: Column, os: Column) -> Column:
    """Device string of a record before fallbacks (may be missing)."""
    seventh = F.get(F.split(hardware, ",", -1), 6)
    windows = (
        F.when(hardware.contains(DEVICE_MARKER), value_after(hardware, DEVICE_MARKER))
        .when(~hardware.contains(DEVICE_WORD), seventh)
    )
    other = F.coalesce(value_after(os, DEVICE_MARKER), value_after(os, IMEI_MARKER))
    return F.when(os.contains(WINDOWS), windows).otherwise(other)


def device_id(dev: Column, action_title: Column, active_user: Column, group: Column) -> Column:
    """Web actions use the user; others the raw device, or the session group without one."""
    return (
        F.when(action_title == WEB_ACTION, active_user)
        .when(is_missing(dev), group)
        .otherwise(dev)
    )


def visitor_id(device: Column, active_user: Column) -> Column:
    """The device unless missing, else the user; never SQL null."""
    return F.coalesce(F.when(is_missing(device), active_user).otherwise(device), F.lit(""))


def client_ip(remote_addr: Column) -> Column:
    """First address of the bracketed list, untrimmed; empty for an empty field."""
    first = F.substring_index(F.translate(remote_addr, "[]", ""), ",", 1)
    return F.when(remote_addr.isNull() | (remote_addr == ""), F.lit("")).otherwise(first)
