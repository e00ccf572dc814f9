"""Plain-Python statement of the request parsing rules, for tests only.

It applies the rules one request at a time; the Spark jobs must agree with it
row for row.
"""

import datetime as dt
import json
import math
import re
from urllib.parse import parse_qs

WHOLE = re.compile(r"^[+-]?\d+\Z")
TIME = r"(\d{2}(:?\d{2}(:?\d{2}([.,]\d+)?)?)?(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?)"
ISO_DASHED = re.compile(rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})([T ]{TIME})?\Z", re.ASCII)
ISO_BASIC = re.compile(rf"^(\d{{4}})(\d{{2}})(\d{{2}})([T ]{TIME})?\Z", re.ASCII)
US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})", re.ASCII)
FLAGS = ["skiing", "suites", "inRoomEntertainment", "conciergeServices", "housekeeping",
         "petFriendlyOptions", "laundryServices", "roomService", "indoorPool", "outdoorPool",
         "fitnessCenter", "complimentaryBreakfast", "businessCenter", "freeGuestParking",
         "complimentaryCoffeaAndTea", "climateControl", "bathroomEssentials"]
BAD = object()


def to_int(v, bits=64):
    if isinstance(v, bool):
        return BAD
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
            return BAD
        out = int(v)
    elif isinstance(v, str):
        t = v.strip()
        if not WHOLE.match(t):
            return BAD
        out = int(t)
    else:
        return BAD
    lim = 2 ** (bits - 1)
    return out if -lim <= out < lim else BAD


def to_float(v):
    if isinstance(v, bool):
        return BAD
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return BAD
    return BAD


def _ymd(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def to_date(v):
    if not isinstance(v, str):
        return BAD
    for rx in (ISO_DASHED, ISO_BASIC):
        m = rx.match(v)
        if m:
            got = _ymd(m.group(1), m.group(2), m.group(3))
            if got:
                return got
    m = US.match(v.strip())
    if m:
        got = _ymd(m.group(3), m.group(1), m.group(2))
        if got:
            return got
    return BAD


def to_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return BAD
    return json.dumps(v)


def to_flag(v):
    if isinstance(v, bool):
        text = "true" if v else "false"
    elif isinstance(v, float) and v == int(v):
        text = str(int(v))
    else:
        text = str(v)
    return text.strip().lower() in ("true", "1", "yes", "y", "t")


def query_id(query, name):
    qs = parse_qs(query or "", keep_blank_values=True)
    if name not in qs:
        return None, f"missing_{name}"
    got = to_int(qs[name][0])
    return (None, f"invalid_{name}") if got is BAD else (got, None)


def _body(text):
    try:
        rec = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return rec if isinstance(rec, dict) else None


def _field(rec, name, conv, required, out):
    if rec.get(name) is None:
        if required:
            return f"missing_{name}"
        out[name] = None
        return None
    got = conv(rec[name])
    if got is BAD:
        return f"invalid_{name}"
    out[name] = got
    return None


def parse_booking(method, query, body):
    cols = ["bookingId", "visitorId", "hotelId", "adults", "checkin", "checkout", "kids",
            "babies", "rooms", "price"]
    empty = dict.fromkeys(cols)
    if method == "DELETE":
        got, reason = query_id(query, "bookingId")
        return {**empty, "bookingId": got}, reason
    if method != "PUT":
        return empty, "method_not_allowed"
    rec = _body(body)
    if rec is None:
        return empty, "malformed_json"
    out = {}
    spec = [("bookingId", to_int, False), ("visitorId", to_int, True), ("hotelId", to_int, True),
            ("adults", lambda v: to_int(v, 32), True), ("checkin", to_date, True),
            ("checkout", to_date, True), ("kids", lambda v: to_int(v, 32), False),
            ("babies", lambda v: to_int(v, 32), False), ("rooms", lambda v: to_int(v, 32), False),
            ("price", to_float, False)]
    for name, conv, required in spec:
        reason = _field(rec, name, conv, required, out)
        if reason:
            return empty, reason
    out["kids"] = 0 if out["kids"] is None else out["kids"]
    out["babies"] = 0 if out["babies"] is None else out["babies"]
    return out, None


def parse_hotel(method, query, body):
    cols = ["hotelId", "hotelname", "pricePerNight", "totalRooms", "country"] + FLAGS
    empty = dict.fromkeys(cols)
    if method == "DELETE":
        got, reason = query_id(query, "hotelId")
        return {**empty, "hotelId": got}, reason
    if method not in ("PUT", "POST"):
        return empty, "method_not_allowed"
    rec = _body(body)
    if rec is None:
        return empty, "malformed_json"
    out = {}
    reason = _field(rec, "hotelId", to_int, False, out)
    if reason:
        return empty, reason
    if method == "POST" and out["hotelId"] is None:
        return empty, "missing_hotelId"
    for name, conv in [("pricePerNight", to_float), ("totalRooms", lambda v: to_int(v, 32)),
                       ("hotelname", to_text)]:
        reason = _field(rec, name, conv, True, out)
        if reason:
            return empty, reason
    reason = _field(rec, "country", to_text, False, out)
    if reason:
        return empty, reason
    for f in FLAGS:
        out[f] = None if rec.get(f) is None else to_flag(rec[f])
    return out, None


def parse_visitor(method, query, body):
    empty = dict.fromkeys(["visitorId", "firstname", "lastname"])
    if method == "DELETE":
        got, reason = query_id(query, "visitorId")
        return {**empty, "visitorId": got}, reason
    if method not in ("PUT", "POST"):
        return empty, "method_not_allowed"
    rec = _body(body)
    if rec is None:
        return empty, "malformed_json"
    out = {}
    reason = _field(rec, "visitorId", to_int, False, out)
    if reason:
        return empty, reason
    if method == "POST" and out["visitorId"] is None:
        return empty, "missing_visitorId"
    for name in ["firstname", "lastname"]:
        reason = _field(rec, name, to_text, True, out)
        if reason:
            return empty, reason
    return out, None
