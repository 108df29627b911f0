"""Plain-Python decoders used as brute-force references for the Spark ingest jobs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

MEASURE_CODES = {
    "elec_used_t1": "1-0:1.8.1", "elec_used_t2": "1-0:1.8.2", "elec_returned_t1": "1-0:2.8.1",
    "elec_returned_t2": "1-0:2.8.2", "actual_elec_used": "1-0:1.7.0", "actual_elec_returned": "1-0:2.7.0",
}


def crc16_arc(data: bytes) -> int:
    crc = 0
    for b in data:
        crc ^= b
        for _ in range(8):
            crc = (crc >> 1) ^ 0xA001 if crc & 1 else crc >> 1
    return crc


def _num(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def decode_telegram(payload: str):
    """(reason, device_time, measures) for one payload; reason None when accepted."""
    m = re.search(r"^[^/]*(/[\s\S]*?!)([0-9A-Fa-f]{4})", payload)
    if not m or any(ord(c) > 127 for c in m.group(1)) or crc16_arc(m.group(1).encode()) != int(m.group(2), 16):
        return "checksum", None, None
    t = re.search(r"(?m)^0-0:1\.0\.0\((\d{12})([WS])\)\r?$", payload)
    if not t:
        return "timestamp", None, None
    try:
        local = datetime.strptime(t.group(1), "%y%m%d%H%M%S")
    except ValueError:
        return "timestamp", None, None
    device_time = local - timedelta(hours=1 if t.group(2) == "W" else 2)
    values = {}
    for name, code in MEASURE_CODES.items():
        v = re.search(r"(?m)^" + re.escape(code) + r"\(([^()\r\n]*)\)", payload)
        values[name] = _num(v.group(1).split("*")[0]) if v and "*" in v.group(1) else None
    tariff = re.search(r"(?m)^0-0:96\.14\.0\(([^()\r\n]*)\)", payload)
    values["actual_tariff"] = _num(tariff.group(1)) if tariff else None
    gas = re.search(r"(?m)^0-1:24\.2\.3\([^()\r\n]*\)\(([^()\r\n]*)\)", payload)
    values["gas_used"] = _num(gas.group(1).split("*")[0]) if gas and "*" in gas.group(1) else None
    return None, device_time, values


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode_fronius(payload: str):
    try:
        j = json.loads(payload)
    except ValueError:
        return "invalid_json", None
    if not isinstance(j, dict):
        return "invalid_json", None
    data = (j.get("Body") or {}).get("Data") or {}
    vals = [((data.get(k) or {}) if isinstance(data.get(k), dict) else {}).get("Value")
            for k in ("PAC", "DAY_ENERGY", "TOTAL_ENERGY")]
    if not all(_is_number(v) for v in vals):
        return "missing", None
    ts = (j.get("Head") or {}).get("Timestamp")
    t = None
    if isinstance(ts, str):
        try:
            t = datetime.fromisoformat(ts).astimezone(timezone.utc).replace(tzinfo=None)
        except ValueError:
            t = None
    return None, (t, *[float(v) for v in vals])


def decode_sma(payload: str, tags: dict[str, str]):
    """tags: register key -> tag (active or required entries only)."""
    try:
        j = json.loads(payload)
    except ValueError:
        return "invalid_json", None
    result = j.get("result") if isinstance(j, dict) else None
    if not isinstance(result, dict) or not result:
        return "no_device", None
    device = next(iter(result.values())) or {}
    found = {}
    for key, reg in device.items():
        if key not in tags:
            continue
        try:
            val = reg["1"][0]["val"]
        except (KeyError, IndexError, TypeError):
            continue
        if _is_number(val):
            found[tags[key]] = float(val)
        elif isinstance(val, str) and val.strip() not in ("None", ""):
            try:
                found[tags[key]] = float(val)
            except ValueError:
                pass
    if "solar_act" not in found or "solar_total" not in found:
        return "missing", None
    return None, (found["solar_act"], found["solar_total"])
