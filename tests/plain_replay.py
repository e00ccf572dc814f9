"""One-request-at-a-time replay of the logs, for tests only.

It follows the replay rules literally with Python dictionaries; the Spark
replay must agree with it on outcomes and on the resulting tables.
"""

import math


def _needed(a, k, b):
    return math.ceil((4 * a + 2 * k + b) / 8)


def booking_step(r, hotels, visitors, table, stays):
    """Apply one parsed booking request to ``table`` and ``stays``; return its outcome."""
    seq, method = r["seq"], r["method"]
    if r["reason"] is not None:
        return (None, r["reason"], None)
    if method == "DELETE":
        bid = r["bookingId"]
        row = table.pop(bid, None)
        if row is not None:
            stays[(row["hotelId"], row["visitorId"], row["checkin"], row["checkout"])] -= 1
        return (bid, None, row is not None)
    a, kd, bb = r["adults"], r["kids"], r["babies"]
    need = _needed(a, kd, bb)
    rooms = r["rooms"] if r["rooms"] is not None else need
    key = (r["hotelId"], r["visitorId"], r["checkin"], r["checkout"])
    if a < 1:
        reason = "no_adult"
    elif r["checkin"] >= r["checkout"]:
        reason = "date_order"
    elif r["rooms"] is not None and r["rooms"] < need:
        reason = "not_enough_rooms"
    elif r["hotelId"] not in hotels:
        reason = "unknown_hotel"
    elif r["visitorId"] not in visitors:
        reason = "unknown_visitor"
    elif (r["bookingId"] is not None and r["bookingId"] in table) or stays.get(key, 0) > 0:
        reason = "duplicate"
    elif not (1 <= a <= 10 and 0 <= kd <= 10 and 0 <= bb <= 10 and 1 <= rooms <= 10):
        reason = "out_of_range"
    elif r["checkin"] < r["received_day"]:
        reason = "in_the_past"
    else:
        reason = None
    if reason:
        return (None, reason, None)
    new_id = max(table) + 1 if table else 1
    nights = (r["checkout"] - r["checkin"]).days
    price = r["price"] if r["price"] is not None and r["price"] > 0 else \
        hotels[r["hotelId"]] * nights * rooms
    table[new_id] = {"bookingId": new_id, "hotelId": r["hotelId"], "visitorId": r["visitorId"],
                     "checkin": r["checkin"], "checkout": r["checkout"], "adults": a,
                     "kids": kd, "babies": bb, "rooms": rooms, "price": price}
    stays[key] = stays.get(key, 0) + 1
    return (new_id, None, None)


def _stays(table):
    stays = {}
    for r in table.values():
        k = (r["hotelId"], r["visitorId"], r["checkin"], r["checkout"])
        stays[k] = stays.get(k, 0) + 1
    return stays


def replay_bookings(requests, hotels, visitors, bookings):
    """requests: parsed rows (dicts) with received_day; hotels: {id: price}; visitors: set;
    bookings: {id: row dict}.  Returns (outcomes {seq: (bookingId, reason, deleted)}, bookings)."""
    table = dict(bookings)
    stays = _stays(table)
    out = {}
    for r in sorted(requests, key=lambda x: x["seq"]):
        out[r["seq"]] = booking_step(r, hotels, visitors, table, stays)
    return out, table


def replay_entities(requests, table, key, names, strip, columns, unknown, cascade_bookings):
    """Hotels (strip=True) or visitors (strip=False).  table: {id: row dict}."""
    table = {k: dict(v) for k, v in table.items()}
    removed = set()
    out = {}

    def name_of(row):
        return tuple(row[n] for n in names)

    for r in sorted(requests, key=lambda x: x["seq"]):
        seq, method = r["seq"], r["method"]
        if r["reason"] is not None:
            out[seq] = (None, r["reason"], None)
            continue
        if method == "DELETE":
            i = r[key]
            gone = table.pop(i, None)
            if gone is not None:
                removed.add(i)
            out[seq] = (i, None, gone is not None)
            continue
        vals = {c: r.get(c) for c in columns}
        if strip:
            vals["hotelname"] = vals["hotelname"].strip()
        new_name = tuple(vals[n] for n in names)
        if key == "hotelId":
            country = vals["country"]
            if method == "PUT":
                country = country.strip() if country is not None else "Unknown"
                vals["country"] = country
            bad = (vals["pricePerNight"] <= 0 or vals["totalRooms"] <= 0
                   or len(vals["hotelname"]) > 200 or (country is not None and len(country) > 200))
        else:
            bad = len(vals["firstname"]) > 200 or len(vals["lastname"]) > 200
        holders = [i for i, row in table.items() if name_of(row) == new_name]
        if method == "PUT":
            if (r[key] is not None and r[key] in table) or holders:
                out[seq] = (None, "duplicate", None)
            elif bad:
                out[seq] = (None, "out_of_range", None)
            else:
                new_id = max(table) + 1 if table else 1
                row = {c: vals[c] for c in columns}
                for c in columns:
                    if row[c] is None:
                        row[c] = False
                table[new_id] = row
                out[seq] = (new_id, None, None)
        else:
            i = r[key]
            if i not in table:
                out[seq] = (None, unknown, None)
            elif any(h != i for h in holders):
                out[seq] = (None, "duplicate", None)
            elif bad:
                out[seq] = (None, "out_of_range", None)
            else:
                for c in columns:
                    if vals[c] is not None:
                        table[i][c] = vals[c]
                out[seq] = (i, None, None)
    kept = {b: row for b, row in cascade_bookings.items() if row[key] not in removed}
    return out, table, kept


def replay_all(booking_reqs, hotel_reqs, visitor_reqs, hotels, visitors, bookings):
    """All logs in one seq order: hotel and visitor changes affect later bookings.

    hotels/visitors/bookings: {id: row dict}.  Returns (outcomes keyed by
    (log, seq), hotels, visitors, bookings).
    """
    hotels = {k: dict(v) for k, v in hotels.items()}
    visitors = {k: dict(v) for k, v in visitors.items()}
    table = {k: dict(v) for k, v in bookings.items()}
    flags_and_main = list(next(iter(hotels.values())).keys()) if hotels else []
    events = ([("booking", r) for r in booking_reqs] + [("hotel", r) for r in hotel_reqs]
              + [("visitor", r) for r in visitor_reqs])
    out = {}
    stays = _stays(table)

    for log, r in sorted(events, key=lambda e: e[1]["seq"]):
        seq = r["seq"]
        if r["reason"] is not None:
            out[(log, seq)] = (None, r["reason"], None)
            continue
        if log == "booking":
            out[(log, seq)] = booking_step(r, {i: h["pricePerNight"] for i, h in hotels.items()},
                                           visitors, table, stays)
            continue
        if log == "hotel":
            key, names, strip, cols, unknown = ("hotelId", ["hotelname"], True, flags_and_main[1:],
                                                "unknown_hotel")
            store = hotels
        else:
            key, names, strip, cols, unknown = ("visitorId", ["firstname", "lastname"], False,
                                                ["firstname", "lastname"], "unknown_visitor")
            store = visitors
        sub, new_store, kept = replay_entities([r], store, key, names, strip, cols, unknown, table)
        out[(log, seq)] = sub[seq]
        store.clear()
        store.update(new_store)
        if len(kept) != len(table):
            table = kept
            stays = _stays(table)
    return out, hotels, visitors, table
