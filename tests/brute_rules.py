"""Plain-Python statement of the ingest rules, used to test the Spark validators."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})"
                 r"(?::([0-9]{2})(?:[.]([0-9]+))?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?")
NUM = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")
TRUE = {"true", "yes", "on", "t", "y", "1"}
FALSE = {"false", "no", "off", "f", "n", "0"}
EPOCH = datetime(1970, 1, 1)


class Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("repeated key")
    return dict(pairs)


def _const(_):
    raise Bad("constant")


def parse_object(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, object_pairs_hook=_pairs, parse_constant=_const)
    except (ValueError, Bad, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def string(x, n):
    if not isinstance(x, str) or len(x) > n:
        raise Bad("string")
    return x


def percent(x):
    if _is_num(x):
        try:
            d = float(x)
        except OverflowError:
            raise Bad("percent")
    elif isinstance(x, str) and NUM.fullmatch(x):
        d = float(x)
    else:
        raise Bad("percent")
    if not math.isfinite(d) or d < 0 or d > 100:
        raise Bad("percent")
    return Decimal(repr(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def int32(x):
    if isinstance(x, bool):
        raise Bad("int")
    if isinstance(x, int):
        v = x
    elif isinstance(x, float):
        if not math.isfinite(x) or x != math.floor(x):
            raise Bad("int")
        v = int(x)
    elif isinstance(x, str) and INT.fullmatch(x):
        v = int(x)
    else:
        raise Bad("int")
    if v < 0 or v > 2147483647:
        raise Bad("int")
    return v


def boolean(x):
    if isinstance(x, bool):
        return x
    if _is_num(x) and x in (0, 1):
        return x == 1
    if isinstance(x, str) and x.lower() in TRUE:
        return True
    if isinstance(x, str) and x.lower() in FALSE:
        return False
    raise Bad("bool")


def _epoch(d: Decimal):
    micros = d * 1000 if abs(d) > Decimal("2e10") else d * 1000000
    micros = int(micros)
    if micros < -62135596800000000 or micros > 253402300799999999:
        raise Bad("ts")
    return EPOCH + timedelta(microseconds=micros)


def timestamp(x):
    if _is_num(x):
        try:
            return _epoch(Decimal(repr(x)) if isinstance(x, float) else Decimal(x))
        except (OverflowError, ValueError, ArithmeticError):
            raise Bad("ts")
    if not isinstance(x, str):
        raise Bad("ts")
    if NUM.fullmatch(x):
        return _epoch(Decimal(x))
    m = ISO.fullmatch(x)
    if not m:
        raise Bad("ts")
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        local = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                         int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        raise Bad("ts")
    if off and off != "Z":
        o = off.replace(":", "")
        oh, om = int(o[1:3]), int(o[3:5])
        if oh >= 24 or om >= 60:
            raise Bad("ts")
        sign = -1 if o[0] == "-" else 1
        local -= sign * timedelta(hours=oh, minutes=om)
    return local


METRIC = [("service_name", lambda x: string(x, 100)), ("timestamp", timestamp),
          ("cpu_usage", percent), ("memory_usage", percent), ("response_time_ms", int32),
          ("request_count", int32), ("error_rate", percent)]
INCIDENT = [("service_name", lambda x: string(x, 100)), ("timestamp", timestamp),
            ("severity", lambda x: string(x, 50)), ("incident_type", lambda x: string(x, 100)),
            ("duration_minutes", int32), ("resolved", boolean)]
SERVICE = [("service_name", lambda x: string(x, 100)), ("team", lambda x: string(x, 100)),
           ("environment", lambda x: string(x, 50)), ("criticality", lambda x: string(x, 50))]


def check(body, rules):
    """The stored values as a tuple, or None when the line is rejected."""
    obj = parse_object(body)
    if obj is None:
        return None
    out = []
    for name, rule in rules:
        if name not in obj or obj[name] is None:
            return None
        try:
            out.append(rule(obj[name]))
        except Bad:
            return None
    return tuple(out)
