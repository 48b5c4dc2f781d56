"""History and dimension queries against Python walks over rows selected by
DuckDB, on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from snapwright.plans import dimensions, history, snapshots
from tests.oracle import duck, norm

STAGES = {"PRE-ORDER": 0, "PAID": 1, "IN-PROCESSING": 2, "BILLED": 3, "SENT": 4, "DELIVERED": 5}
IGNORED = {"dat_atui", "num_ulti_vers_sist", "cod_aces_tokn", "file_name", "arrived_at", "event_time",
           "version_number", "copy_no", "txt_detl_idt_pedi_pgto"}


def fetch(con, sql):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return [dict(zip(names, r)) for r in res.fetchall()]


def snapshot_key(r):
    return (r["event_time"], r["version_number"] is not None, r["version_number"] or 0, r["arrived_at"], r["file_name"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    con = duck(tables_dir)
    valid = fetch(con, history.ORDERED_DISTINCT_SNAPSHOTS_SQL.replace("d AS (", "d_unused AS (") + " SELECT * FROM v "
                  "WHERE txt_detl_idt_pedi_pgto IS NOT NULL AND event_time IS NOT NULL")
    distinct = fetch(con, history.ORDERED_DISTINCT_SNAPSHOTS_SQL + " SELECT * FROM d")
    current = fetch(con, snapshots.CURRENT_ORDERS_SQL)
    return tables_dir, valid, distinct, current


def by_order(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["txt_detl_idt_pedi_pgto"]].append(r)
    for rs in out.values():
        rs.sort(key=snapshot_key)
    return out


def test_snapshot_changes(spark, case):
    tables_dir, _, distinct, _ = case
    want = set()
    for order, rs in by_order(distinct).items():
        for a, b in zip(rs, rs[1:]):
            changed = tuple(sorted(c for c in b if c not in IGNORED and norm(a[c]) != norm(b[c])))
            want.add((order, b["file_name"], a["file_name"], changed))
    got = {(r[0], r[1], r[2], tuple(r[3])) for r in history.snapshot_changes(spark, tables_dir).collect()}
    assert got == want


def test_status_regressions(spark, case):
    tables_dir, _, distinct, _ = case
    want = set()
    for order, rs in by_order(distinct).items():
        staged = []
        for r in rs:
            s = (r["stat_pedi"] or "").upper()
            s = s[len("PARTIALLY-"):] if s.startswith("PARTIALLY-") else s
            if r["stat_pedi"] is not None and s in STAGES:
                staged.append((STAGES[s], r))
        for (sa, a), (sb, b) in zip(staged, staged[1:]):
            if sb < sa:
                want.add((order, b["file_name"], a["stat_pedi"], b["stat_pedi"]))
    got = {(r[0], r[1], r[3], r[4]) for r in history.status_regressions(spark, tables_dir).collect()}
    assert got == want


def test_customer_attribute_history(spark, case):
    tables_dir, valid, _, _ = case
    per_customer = defaultdict(list)
    for r in valid:
        c = r["objt_clie"]
        if c and c["cod_rfrc_clie"] is not None:
            per_customer[c["cod_rfrc_clie"]].append(r)
    want = set()
    for cid, rs in per_customer.items():
        rs.sort(key=lambda r: (r["event_time"], r["txt_detl_idt_pedi_pgto"], r["version_number"] is not None,
                               r["version_number"] or 0, r["arrived_at"], r["file_name"]))
        prev = None
        for r in rs:
            c = r["objt_clie"]
            attrs = (c["nom_clie"], c["nom_ende_emai_clie"], c["nom_tipo_docm"],
                     c["objt_tel_clie"] and c["objt_tel_clie"]["num_tel_clie"])
            if prev is None or attrs != prev:
                want.add((cid, r["file_name"]) + attrs)
            prev = attrs
    got = {(r["customer_id"], r["file_name"], r["name"], r["email"], r["document"], r["phone_number"])
           for r in history.customer_attribute_history(spark, tables_dir).collect()}
    assert got == want


def test_shipment_status_timeline(spark, case):
    tables_dir, valid, _, _ = case
    seen = {}
    for r in valid:
        for s in r["list_envo"] or []:
            if not s or s["cod_tipo_entg"] is None:
                continue
            key = (r["txt_detl_idt_pedi_pgto"], s["cod_tipo_entg"])
            e = seen.setdefault(key, {"latest": None, "BILLED": None, "SENT": None, "DELIVERED": None})
            if e["latest"] is None or (r["event_time"], r["file_name"]) > e["latest"][0]:
                e["latest"] = ((r["event_time"], r["file_name"]), s["cod_venr"])
            st = s["nom_stat_entg"]
            if st in ("BILLED", "SENT", "DELIVERED") and (e[st] is None or r["event_time"] < e[st]):
                e[st] = r["event_time"]
    want = {(k[0], k[1], e["latest"][1], norm(e["BILLED"]), norm(e["SENT"]), norm(e["DELIVERED"])) for k, e in seen.items()}
    got = {tuple(norm(v) for v in r) for r in history.shipment_status_timeline(spark, tables_dir).collect()}
    assert got == want


def test_removed_lines(spark, case):
    tables_dir, valid, _, current = case
    last_seen = {}
    for r in valid:
        for ln in r["list_item_pedi"] or []:
            if ln and ln["cod_vrne_prod"] is not None and ln["idt_venr"] is not None:
                k = (r["txt_detl_idt_pedi_pgto"], ln["cod_vrne_prod"], ln["idt_venr"])
                last_seen[k] = max(last_seen.get(k, r["event_time"]), r["event_time"])
    now = {(o["txt_detl_idt_pedi_pgto"], ln["cod_vrne_prod"], ln["idt_venr"])
           for o in current for ln in (o["list_item_pedi"] or []) if ln}
    want = {k + (norm(t),) for k, t in last_seen.items() if k not in now}
    got = {tuple(norm(v) for v in r) for r in history.removed_lines(spark, tables_dir).collect()}
    assert got == want


def test_current_customer_item_and_promotion(spark, case):
    tables_dir, _, _, current = case
    cust, n_orders = {}, Counter()
    items, n_lines = {}, Counter()
    promos, promo_orders = {}, defaultdict(set)
    for o in current:
        oid, t = o["txt_detl_idt_pedi_pgto"], o["event_time"]
        c = o["objt_clie"]
        if c and c["cod_rfrc_clie"] is not None:
            n_orders[c["cod_rfrc_clie"]] += 1
            if c["cod_rfrc_clie"] not in cust or (t, oid) > cust[c["cod_rfrc_clie"]][0]:
                cust[c["cod_rfrc_clie"]] = ((t, oid), c["nom_ende_emai_clie"])
        for pos, ln in enumerate(o["list_item_pedi"] or []):
            if ln and ln["cod_vrne_prod"] is not None:
                n_lines[ln["cod_vrne_prod"]] += 1
                if ln["cod_vrne_prod"] not in items or (t, oid, pos) > items[ln["cod_vrne_prod"]][0]:
                    items[ln["cod_vrne_prod"]] = ((t, oid, pos), ln["nom_item"], ln["vlr_prec_unit_brut"])
        for pos, p in enumerate(o["list_prmo"] or []):
            if p and p["cod_prmo"] is not None:
                promo_orders[p["cod_prmo"]].add(oid)
                if p["cod_prmo"] not in promos or (t, oid, pos) > promos[p["cod_prmo"]][0]:
                    promos[p["cod_prmo"]] = ((t, oid, pos), p["nom_prmo"], p["objt_cupo"] and p["objt_cupo"]["cod_idef_cupo"])
    got = {r["id"]: (r["email"], r["n_orders"]) for r in dimensions.current_customer(spark, tables_dir).collect()}
    assert got == {k: (v[1], n_orders[k]) for k, v in cust.items()}
    got = {r["id"]: (r["name"], r["unit_price"], r["n_lines"]) for r in dimensions.current_item(spark, tables_dir).collect()}
    assert got == {k: (v[1], v[2], n_lines[k]) for k, v in items.items()}
    got = {r["id"]: (r["name"], r["coupon_id"], r["n_orders"]) for r in dimensions.current_promotion(spark, tables_dir).collect()}
    assert got == {k: (v[1], v[2], len(promo_orders[k])) for k, v in promos.items()}


def test_order_item_id_collisions(spark, case):
    tables_dir, _, _, current = case
    ids = defaultdict(list)
    for o in current:
        for ln in o["list_item_pedi"] or []:
            if ln and ln["cod_vrne_prod"] is not None:
                ids[o["txt_detl_idt_pedi_pgto"] + ln["cod_vrne_prod"]].append(o["txt_detl_idt_pedi_pgto"])
    want = {(k, len(v), len(set(v))) for k, v in ids.items() if len(v) > 1}
    assert {tuple(r) for r in dimensions.order_item_id_collisions(spark, tables_dir).collect()} == want


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$")


def valid_time(t) -> bool:
    if not isinstance(t, str) or not ISO.match(t):
        return False
    try:
        dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return False
    return True


def test_order_line_history(spark, case):
    tables_dir, _, distinct, _ = case
    want = set()
    for order, rs in by_order(distinct).items():
        for i, r in enumerate(rs):
            nxt = rs[i + 1]["event_time"] if i + 1 < len(rs) else None
            for pos, ln in enumerate(r["list_item_pedi"] or []):
                want.add((order, pos, ln and ln["cod_vrne_prod"], norm(r["event_time"]), norm(nxt), nxt is None, r["file_name"]))
    got = {
        (x["order_id"], x["line_no"], x["sku"], norm(x["valid_from"]), norm(x["valid_to"]), x["is_current"], x["file_name"])
        for x in history.order_line_history(spark, tables_dir).collect()
    }
    assert got == want
