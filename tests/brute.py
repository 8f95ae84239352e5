"""Plain-Python versions of the decoders, used as independent checks."""

from __future__ import annotations

import html
import re

import duckdb

OPTION_RE = re.compile(r'<option value="(\d+)".*?>(.*?)</option>')
POINT_RE = re.compile(r"name:\s*'([^']+)'\s*,\s*y:\s*(\d+)")
RAW_POINT_RE = re.compile(r"name:'([^']+)', y:(\d+)")
CODE_RE = re.compile(r"[0-9]{3}")


def table(tables_dir: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def route_catalog(pages):
    out = []
    for p in pages:
        if p["body"] is None:
            continue
        kept = [m for m in OPTION_RE.finditer(p["body"]) if m.group(1) != "0"]
        for pos, m in enumerate(kept):
            out.append((p["cycle_id"], p["server"], pos, m.group(1), m.group(2).strip()))
    return out


def chart_points(charts, drop_zero=True):
    out = []
    for c in charts:
        if c["error"] is not None or c["body"] is None or "Nenhum registro" in c["body"]:
            continue
        for pos, m in enumerate(POINT_RE.finditer(c["body"])):
            calls = int(m.group(2))
            if drop_zero and calls == 0:
                continue
            out.append((c["cycle_id"], c["server"], c["route_id"], c["route"], c["collected_at"], pos,
                        html.unescape(m.group(1)), calls))
    return out


def chart_points_raw(charts):
    out = []
    for c in charts:
        if c["body"] is None:
            continue
        for pos, m in enumerate(RAW_POINT_RE.finditer(c["body"])):
            out.append((c["cycle_id"], c["server"], c["route_id"], html.unescape(c["route"]).strip(),
                        c["collected_at"], pos, m.group(1), int(m.group(2))))
    return out


def monitor(points, threshold=5.0):
    """points: iterable of (key, label, calls) -> {key: (total, answered, asr, mix)} for flagged."""
    totals, codes = {}, {}
    for key, label, calls in points:
        if calls == 0:
            continue
        m = CODE_RE.search(label)
        code = m.group(0) if m else None
        totals[key] = totals.get(key, 0) + calls
        if code is not None:
            codes.setdefault(key, {})
            codes[key][code] = codes[key].get(code, 0) + calls
    out = {}
    for key, total in totals.items():
        answered = codes.get(key, {}).get("200", 0)
        asr = (answered / total) * 100
        if asr < threshold:
            items = sorted(codes.get(key, {}).items(), key=lambda kv: (-(kv[1] / total * 100), kv[0]))
            mix = " | ".join(f"{c}: {n / total * 100:.1f}%" for c, n in items)
            out[key] = (total, answered, asr, mix)
    return out


def _envelope(status, body):
    """(reason_code, parsed) for one landed page, per the service's rules."""
    import json

    if status != 200:
        return "http", None
    try:
        obj = json.loads(body)
    except Exception:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if "error" not in obj:
        return "missing_error", obj
    err = obj["error"]
    if isinstance(err, bool) or not isinstance(err, (int, float)) or err != 0:
        return "error_flag", obj
    return None, obj


def paged_scan(pages):
    """Sequential scan per request: list of (request_id, page_start, seq, n, total),
    and per-request outcome (status, n_records, header, reason) with records."""
    by_req = {}
    for p in sorted(pages, key=lambda p: (p["request_id"], p["page_start"], p["fetched_at"])):
        by_req.setdefault(p["request_id"], {}).setdefault(p["page_start"], p)
    read_rows, outcomes = [], {}
    for req, pg in by_req.items():
        first = pg.get(0)
        if first is None:
            outcomes[req] = ("failed", 0, None, "missing_page", [])
            continue
        code0, obj0 = _envelope(first["http_status"], first["body"])
        total = obj0.get("total_records") if code0 is None else None
        records, fail, offset, seq = [], None, 0, 0
        while True:
            page = pg.get(offset)
            if page is None:
                fail = fail or "missing_page"
                break
            code, obj = _envelope(page["http_status"], page["body"])
            data = (obj or {}).get("data")
            n = len(data) if isinstance(data, list) else 0
            read_rows.append((req, offset, seq, n, total))
            if code is not None:
                fail = fail or code
                break
            if n == 0:
                break
            records.extend(data)
            if any(set(r) - set(records[0]) for r in data):
                fail = fail or "extra_key"
            offset += 1000
            seq += 1
            if total is None or offset >= total:
                break
        header = list(records[0].keys()) if records else None
        outcomes[req] = (
            "exported" if fail is None else "failed",
            len(records) if fail is None else 0,
            ",".join(header) if header is not None else None,
            fail,
            records,
        )
    return read_rows, outcomes


WS_RE = re.compile(r"\s+")


def squish(s):
    return None if s is None else WS_RE.sub(" ", s).strip()


def p_int(s, bits):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def p_ts(s):
    import datetime as dt

    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
    if m:
        y, mo, d, h, mi, se = map(int, m.groups())
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
        if not m:
            return None
        d, mo, y, h, mi, se = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def p_brl(s):
    from decimal import ROUND_HALF_UP, Decimal

    if s is None:
        return None
    t = s.replace("R$", "").strip().replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 7 else None


def typed(cells):
    vals = {
        "campaign_id": p_int(cells[0], 64), "registered_at": p_ts(cells[5]),
        "file_rows": p_int(cells[6], 32), "sent": p_int(cells[7], 32), "blacklisted": p_int(cells[8], 32),
        "errors": p_int(cells[9], 32), "amount": p_brl(cells[10]),
    }
    bad = next((k for k in ("campaign_id", "registered_at", "file_rows", "sent", "blacklisted", "errors", "amount")
                if vals[k] is None), None)
    vals.update(type_name=cells[1], name=cells[2], cost_center=cells[3], client=cells[4],
                status=cells[11] if len(cells) > 11 else "Finalizada")
    return vals, bad


def history_load(pages, parse_page):
    """Sequential loader: per page (run_id, page_start, outcome, body_rows, accepted),
    and per run the accepted records in order, and whether it failed."""
    runs = {}
    for p in pages:
        runs.setdefault(p["run_id"], []).append(p)
    page_rows, run_out = [], {}
    for run, pgs in runs.items():
        pgs.sort(key=lambda p: p["page_start"])
        seen, records, failed = set(), [], False
        for p in pgs:
            parsed = parse_page(p["body"])
            body_rows = len(parsed["rows"])
            if not parsed["has_table"]:
                page_rows.append((run, p["page_start"], "failed", body_rows, 0))
                failed = True
                break
            if body_rows == 0:
                page_rows.append((run, p["page_start"], "stop_empty", 0, 0))
                break
            acc = []
            for raw in parsed["rows"]:
                cells = [squish(c) for c in raw]
                if len(cells) < 11:
                    continue
                cid = p_int(cells[0], 64)
                if cid is None or cid in seen:
                    continue
                seen.add(cid)
                vals, bad = typed(cells)
                if bad is None:
                    acc.append(vals)
            if not acc:
                page_rows.append((run, p["page_start"], "stop_no_new", body_rows, 0))
                break
            page_rows.append((run, p["page_start"], "loaded", body_rows, len(acc)))
            records.extend(acc)
            if body_rows < 1000:
                break
        first_fetch = min(p["fetched_at"] for p in pgs)
        run_out[run] = {"failed": failed, "records": [] if failed else records, "order": (first_fetch, run)}
    return page_rows, run_out
