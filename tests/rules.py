"""A plain-Python restatement of the record rules, used as a brute-force check.

It runs on the driver over small inputs only and exists to test the Spark expressions.
"""

from __future__ import annotations

import json

MAX_EPOCH_SECONDS = 253402300800
_WS = " \t\n\r"


def _strict_constant(name):
    raise ValueError(name)


def _first_value(text: str):
    """(ok, value) for the first strict JSON value after white space; numbers stay
    ("int" | "float", token) pairs so their literal form can be checked."""
    body = text.lstrip(_WS)
    dec = json.JSONDecoder(parse_constant=_strict_constant, parse_int=lambda t: ("int", t), parse_float=lambda t: ("float", t))
    try:
        value, _ = dec.raw_decode(body)
    except ValueError:
        return False, None
    return True, value


def classify(value: bytes | None, live: bool = False):
    """(reason, ticker, price, volume, created_at) for one payload."""
    if value is None or len(value) == 0:
        return ("empty", None, None, None, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", None, None, None, None)
    ok, doc = _first_value(text)
    if not ok:
        return ("bad_json", None, None, None, None)
    if not isinstance(doc, dict):
        return ("not_object", None, None, None, None)
    if any(f not in doc for f in ("ticker", "price", "volume", "created_at")):
        return ("missing_field", None, None, None, None)

    def num(v):
        return isinstance(v, tuple) and v[0] in ("int", "float")

    t, p, v, c = doc["ticker"], doc["price"], doc["volume"], doc["created_at"]
    ticker_ok = t is None or isinstance(t, str) or num(t)
    price_ok = p is None or num(p)
    volume_ok = v is None or (isinstance(v, tuple) and v[0] == "int" and -(2**31) <= int(v[1]) < 2**31)
    time_ok = c is None or num(c)
    if not (ticker_ok and price_ok and volume_ok and time_ok):
        return ("bad_type", None, None, None, None)
    created = None if c is None else float(c[1])
    if created is None or not (0 <= created < MAX_EPOCH_SECONDS):
        return ("bad_time", None, None, None, None)
    ticker = t if (t is None or isinstance(t, str)) else t[1]
    price = None if p is None else float(p[1])
    volume = None if v is None else int(v[1])
    if live and (ticker is None or price is None or volume is None):
        return ("null_field", None, None, None, None)
    return (None, ticker, price, volume, created)


def decode(value: bytes | None):
    """(ticker, price, volume, created_at): each field filled when the payload is a readable
    object and the field is present, non-null and of its required type."""
    if value is None or len(value) == 0:
        return (None, None, None, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return (None, None, None, None)
    ok, doc = _first_value(text)
    if not ok or not isinstance(doc, dict):
        return (None, None, None, None)

    def num(v):
        return isinstance(v, tuple) and v[0] in ("int", "float")

    t, p, v, c = (doc.get(f) for f in ("ticker", "price", "volume", "created_at"))
    ticker = t if isinstance(t, str) else (t[1] if num(t) else None)
    price = float(p[1]) if num(p) else None
    volume = int(v[1]) if isinstance(v, tuple) and v[0] == "int" and -(2**31) <= int(v[1]) < 2**31 else None
    created = float(c[1]) if num(c) else None
    return (ticker, price, volume, created)


def archive_time(created: float):
    """The archive's zoneless UTC time: epoch seconds rounded half to even to the microsecond."""
    import datetime as dt

    return dt.datetime.fromtimestamp(created, dt.timezone.utc).replace(tzinfo=None)


def key_ticker(key: bytes | None):
    """The ticker a message key names: exactly one JSON string or number, else None."""
    if key is None:
        return None
    try:
        text = bytes(key).decode("utf-8")
    except UnicodeDecodeError:
        return None
    dec = json.JSONDecoder(parse_constant=_strict_constant, parse_int=lambda t: ("int", t), parse_float=lambda t: ("float", t))
    body = text.strip(_WS)
    try:
        value, end = dec.raw_decode(body)
    except ValueError:
        return None
    if end != len(body):
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, tuple):
        return value[1]
    return None
