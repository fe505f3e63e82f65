"""Literal, single-machine re-statements of Silver rules, used only as test oracles.

They follow the written rules step by step with plain pandas over small test
tables, so the distributed closed forms can be checked against them.
"""

from __future__ import annotations

import hashlib
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

RAW = ["transaction_id", "customer_id", "product_id", "event_ts", "amount", "payment_channel",
       "device_id", "is_fraud", "source_batch_id", "updated_at"]


def to_long(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = str(v).strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def to_ts(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = str(v).strip(" ")
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        return None
    try:
        return datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def to_date(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = str(v).strip(" ")
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return None
    try:
        return datetime.strptime(t, "%Y-%m-%d").date()
    except ValueError:
        return None


def to_amount(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    t = str(v).strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 10 else None


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def customers(shoppers: pd.DataFrame) -> dict:
    best = {}
    for r in shoppers.to_dict("records"):
        cid = to_long(r["customer_id"])
        if cid is None:
            continue
        email = none(r["email"])
        k = (r["ingested_at"], r["source_file"], email is not None, email or "")
        if cid not in best or k > best[cid][0]:
            best[cid] = (k, r)
    out = {}
    for cid, (_, r) in best.items():
        email = none(r["email"])
        out[cid] = dict(country=none(r["country"]), segment=none(r["segment"]),
                        created_date=to_date(r["created_date"]),
                        email=email.strip(" ").lower() if email is not None else None)
    return out


def products(goods: pd.DataFrame) -> dict:
    best = {}
    for r in goods.to_dict("records"):
        pid = none(r["product_id"])
        if pid is None:
            continue
        price = none(r["price"])
        k = (r["ingested_at"], price is not None, price if price is not None else Decimal(0))
        if pid not in best or k > best[int(pid)][0]:
            best[int(pid)] = (k, r)
    return {pid: dict(category=r["category"], price=r["price"]) for pid, (_, r) in best.items()
            if none(r["price"]) is not None and r["price"] > 0}


def classify_rows(payments: pd.DataFrame, cust: dict, prod: dict) -> list[dict]:
    rows = {}
    for r in payments.to_dict("records"):
        r = {k: none(r.get(k)) for k in RAW + ["ingested_at"]}
        if r["source_batch_id"] is None:
            r["source_batch_id"] = "initial"
            r["updated_at"] = r["event_ts"]
        key = tuple(r[k] for k in RAW)
        if key not in rows or r["ingested_at"] > rows[key]["ingested_at"]:
            rows[key] = r
    out = []
    for r in rows.values():
        tid, c, p = to_long(r["transaction_id"]), to_long(r["customer_id"]), to_long(r["product_id"])
        ets, amt, upd = to_ts(r["event_ts"]), to_amount(r["amount"]), to_ts(r["updated_at"])
        flag = to_long(r["is_fraud"])
        if tid is None:
            reason = "INVALID_TRANSACTION_ID"
        elif c is None:
            reason = "INVALID_CUSTOMER_ID"
        elif p is None:
            reason = "INVALID_PRODUCT_ID"
        elif ets is None:
            reason = "INVALID_EVENT_TS"
        elif amt is None or amt <= 0:
            reason = "INVALID_AMOUNT"
        elif r["payment_channel"] not in ("card", "wallet", "transfer"):
            reason = "INVALID_PAYMENT_CHANNEL"
        elif flag not in (0, 1):
            reason = "INVALID_FRAUD_FLAG"
        elif upd is None:
            reason = "INVALID_UPDATED_AT"
        elif c not in cust:
            reason = "UNKNOWN_CUSTOMER"
        elif p not in prod:
            reason = "UNKNOWN_PRODUCT"
        else:
            reason = None
        raw_marked = "|".join("\x00" if r[k] is None else r[k] for k in RAW)
        key = f"id:{tid}" if tid is not None else "sha:" + hashlib.sha256(raw_marked.encode()).hexdigest()
        batch_sort = "" if r["source_batch_id"] == "initial" else r["source_batch_id"]
        out.append(dict(r, t_id=tid, t_customer=c, t_product=p, t_ets=ets, t_amount=amt, t_flag=flag,
                        t_updated=upd, reason=reason, key=key, batch_sort=batch_sort))
    return out


def replay(rows: list[dict]) -> tuple[dict, list[dict]]:
    """Run the batch steps literally: newest version per key, upsert if newer, quarantine insert-only."""
    steps = sorted({r["batch_sort"] for r in rows})
    silver: dict = {}
    quarantine: list[dict] = []
    seen_triples: set = set()
    for step in steps:
        received = [r for r in rows if r["batch_sort"] <= step]
        newest: dict = {}
        for r in received:
            o = (r["t_updated"] is not None, r["t_updated"] or datetime.min, r["batch_sort"], r["ingested_at"],
                 tuple("" if r[k] is None else r[k] for k in RAW))
            if r["key"] not in newest or o > newest[r["key"]][0]:
                newest[r["key"]] = (o, r)
        added = []
        for _, r in newest.values():
            if r["reason"] is None:
                cur = silver.get(r["key"])
                if cur is None or cur["t_updated"] < r["t_updated"]:
                    silver[r["key"]] = r
            else:
                triple = (r["transaction_id"], r["source_batch_id"], r["reason"])
                if triple not in seen_triples:
                    added.append(r)
        for r in added:
            seen_triples.add((r["transaction_id"], r["source_batch_id"], r["reason"]))
        quarantine.extend(added)
    return silver, quarantine
