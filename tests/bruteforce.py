"""Plain-Python statements of the load and snapshot rules, applied row by row
to small tables, as independent references for the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

NUMERAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
PLAIN_INT = re.compile(r"^[+-]?\d+$")
ISO_TS = re.compile(r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?\s*$")
WS = " \t\n\r\f\v"
DC_TOKENS = {"CCS", "CHADEMO", "TESLA", "J3400"}


def to_long(text):
    if text is None or not NUMERAL.match(text):
        return None
    v = int(Decimal(text.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -2 ** 63 <= v < 2 ** 63 else None


def to_double(text):
    if text is None or not NUMERAL.match(text):
        return None
    return float(text.strip())


def to_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y")):
        if re.match(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def to_utc(text):
    if text is None:
        return None
    m = ISO_TS.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if m.group(3):
        frac = m.group(3)[1:7].ljust(6, "0")
        base = base.replace(microsecond=int(frac))
    zone = m.group(4)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        base -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
    return base


def file_date(name):
    m = re.search(r"(\d{8})", name or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def scoped(rows):
    return [r for r in rows if r["fuel_type_code"] == "ELEC" and r["country"] == "US"]


TYPED = {
    "station_id": ("id", to_long), "latitude": ("latitude", to_double),
    "longitude": ("longitude", to_double), "ev_level1_evse_num": ("ev_level1_evse_num", to_long),
    "ev_level2_evse_num": ("ev_level2_evse_num", to_long),
    "ev_dc_fast_num": ("ev_dc_fast_count", to_long), "open_date": ("open_date", to_date),
    "updated_at": ("updated_at", to_utc),
}


def type_station(r):
    conn = (r["ev_connector_types"] or "").split()
    return (to_long(r["id"]), r["station_name"], r["city"], r["state"], r["zip"],
            to_double(r["latitude"]), to_double(r["longitude"]), to_long(r["ev_level1_evse_num"]),
            to_long(r["ev_level2_evse_num"]), to_long(r["ev_dc_fast_count"]), tuple(conn),
            r["status_code"], to_date(r["open_date"]), to_utc(r["updated_at"]))


def snapshot_load(landing):
    newest = max((file_date(r["snapshot_file"]) for r in landing if file_date(r["snapshot_file"])),
                 default=None)
    return [type_station(r) for r in scoped(landing) if file_date(r["snapshot_file"]) == newest]


def load_rejects(landing):
    out = []
    for r in scoped(landing):
        for name, (src, rule) in TYPED.items():
            raw = r[src]
            if raw is not None and raw.strip(" ") != "" and rule(raw) is None:
                out.append((r["snapshot_file"], r["id"], name, raw))
    return out


def registration_history(landing):
    files = defaultdict(list)
    for r in landing:
        files[r["file_name"]].append(r)
    order = sorted(files, key=lambda f: (max(r["landed_at"] for r in files[f]), f))
    table = []
    for f in order:
        rows = files[f]
        bad = any(any(r[c] is None for c in ("state", "state_name", "year", "ev_count", "vehicle_type"))
                  or not PLAIN_INT.match(r["year"].strip(WS)) or not PLAIN_INT.match(r["ev_count"].strip(WS))
                  for r in rows)
        if bad:
            continue
        new = [(r["state"].strip(WS), r["state_name"].strip(WS), int(r["year"].strip(WS)),
                int(r["ev_count"].strip(WS)), r["vehicle_type"].strip(WS)) for r in rows]
        years = {n[2] for n in new}
        table = [t for t in table if t[2] not in years] + new
    return table


def population_history(census):
    table = []
    for r in sorted(census, key=lambda r: r["fetched_at"]):
        if r["http_status"] != 200:
            continue
        try:
            doc = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, list) or not doc or not all(isinstance(a, list) for a in doc):
            continue
        text = [[None if v is None else str(v) for v in a] for a in doc]
        header = text[0]
        if not all(k in header for k in ("NAME", "B01003_001E", "state")):
            continue
        i_name, i_pop, i_state = (header.index(k) for k in ("NAME", "B01003_001E", "state"))

        def get(rec, i):
            return rec[i] if i < len(rec) else None
        recs = text[1:]
        if any(get(x, i_pop) is None or not PLAIN_INT.match(get(x, i_pop)) for x in recs):
            continue
        new = []
        for x in recs:
            st = get(x, i_state)
            if st == "72":
                continue
            fips = st if st is None or len(st) >= 2 else st.rjust(2, "0")
            new.append((fips, get(x, i_name), r["vintage_year"], int(get(x, i_pop))))
        table = [t for t in table if t[2] != r["vintage_year"]] + new
    return table


def freshness(checks, station_rows):
    newest = max((r["_ingested_at"] for r in station_rows if r["_ingested_at"]), default=None)
    out = []
    for c in checks:
        lu = None
        if c["http_status"] == 200:
            try:
                doc = json.loads(c["body"])
                lu = to_utc(doc.get("last_updated")) if isinstance(doc, dict) else None
            except (TypeError, ValueError):
                lu = None
        proceed = True if not station_rows else (lu is not None and newest is not None and lu > newest)
        out.append((c["checked_at"], lu, proceed))
    return out


def stations_by_snapshot(landing):
    groups = defaultdict(lambda: [set(), set(), set()])
    for r in scoped(landing):
        sid = to_long(r["id"])
        if sid is None:
            continue
        g = groups[(file_date(r["snapshot_file"]), r["state"])]
        g[0].add(sid)
        if r["status_code"] == "E":
            g[1].add(sid)
        if DC_TOKENS & set((r["ev_connector_types"] or "").split()):
            g[2].add(sid)
    return [(d, s, len(a), len(b), len(c)) for (d, s), (a, b, c) in groups.items()]


def churn(landing):
    per = defaultdict(lambda: defaultdict(lambda: [set(), set()]))
    for r in scoped(landing):
        if r["id"] is None or r["id"].strip(" ") == "":
            continue
        d = file_date(r["snapshot_file"])
        e = per[d][r["id"].strip(" ")]
        if r["state"] is not None:
            e[0].add(r["state"])
        e[1].add(r["status_code"])
    dates = sorted(per, key=lambda d: (d is not None, d))
    counts = defaultdict(lambda: [0, 0, 0])
    for prev, cur in zip(dates, dates[1:]):
        a, b = per[cur], per[prev]
        for sid in set(a) | set(b):
            if sid in a and sid not in b:
                counts[(cur, min(a[sid][0], default=None))][0] += 1
            elif sid in b and sid not in a:
                counts[(cur, min(b[sid][0], default=None))][1] += 1
            elif a[sid][1] != b[sid][1]:
                counts[(cur, min(a[sid][0], default=None))][2] += 1
    return [(d, s, x, y, z) for (d, s), (x, y, z) in counts.items() if x + y + z > 0]
