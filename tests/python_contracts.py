"""Plain-Python statements of the event contracts, used to check the Spark
column rules record by record."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

TXN_KEYS = {"event_id", "transaction_id", "event_time", "amount", "transaction_dt", "product_cd", "card_features",
            "address_features", "email_domain_features", "identity_features", "schema_version"}
LABEL_KEYS = {"event_id", "transaction_id", "labeled_at", "is_fraud", "label_source", "schema_version"}
ZONE = re.compile(r"([Zz]|[+-]\d{2}(:?\d{2})?)$")


def _finite_everywhere(x) -> bool:
    if isinstance(x, float):
        return math.isfinite(x)
    if isinstance(x, dict):
        return all(_finite_everywhere(v) for v in x.values())
    if isinstance(x, list):
        return all(_finite_everywhere(v) for v in x)
    return True


def _nonempty_str(o, k):
    return isinstance(o.get(k), str) and len(o[k]) > 0


def _int_pos(o, k):
    v = o.get(k)
    return isinstance(v, int) and not isinstance(v, bool) and v > 0


def _zoned(o, k):
    v = o.get(k)
    if not isinstance(v, str) or not ZONE.search(v):
        return False
    try:
        datetime.fromisoformat(v.replace("z", "+00:00").replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def transaction_event(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, "UnicodeDecodeError"
    try:
        o = json.loads(text)
    except ValueError:
        return False, "ValidationError"
    ok = (isinstance(o, dict) and set(o) <= TXN_KEYS and _nonempty_str(o, "event_id") and _int_pos(o, "transaction_id")
          and _zoned(o, "event_time") and _number(o.get("amount")) and math.isfinite(o["amount"]) and o["amount"] >= 0
          and (o.get("transaction_dt") is None or (_number(o["transaction_dt"]) and math.isfinite(o["transaction_dt"])
                                                   and o["transaction_dt"] >= 0))
          and _nonempty_str(o, "product_cd") and _nonempty_str(o, "schema_version")
          and all(k not in o or (isinstance(o[k], dict) and _finite_everywhere(o[k]))
                  for k in ("card_features", "address_features", "email_domain_features", "identity_features")))
    return (True, None) if ok else (False, "ValidationError")


def label_event(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, "UnicodeDecodeError"
    try:
        o = json.loads(text)
    except ValueError:
        return False, "ValidationError"
    ok = (isinstance(o, dict) and set(o) == LABEL_KEYS and _nonempty_str(o, "event_id") and _int_pos(o, "transaction_id")
          and _zoned(o, "labeled_at") and isinstance(o.get("is_fraud"), bool) and _nonempty_str(o, "label_source")
          and _nonempty_str(o, "schema_version"))
    return (True, None) if ok else (False, "ValidationError")
