"""A literal, batch-by-batch model of the warehouse in plain Python.

Used only by tests: it walks the raw feeds one ``changed_at`` batch at a time
(validation of every feed first, then customers, products, dates, activities
and the fact), with its own parsers written with Python's ``re``, ``datetime``
and ``decimal``.  The Spark engine computes the same tables with window
functions and as-of joins; comparing the two checks the engine's semantics.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

OPEN_END = dt.datetime(9999, 12, 31)

COLUMNS = {
    "customers": ("customer_id", "name", "city", "signup_date"),
    "products": ("product_id", "product_name", "category", "price"),
    "orders": ("order_id", "customer_id", "order_date", "total_amount"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity"),
    "user_activity": ("activity_id", "customer_id", "activity_type", "activity_time"),
}
ORDER = ("customers", "products", "orders", "order_items", "user_activity")


def strip(s):
    return None if s is None else s.strip(" ")


def blank(s):
    return s is None or s.strip(" ") == ""


def p_date(s):
    if s is None:
        return None
    t = s.strip(" ")
    forms = (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
        (r"[0-9]{2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    )
    for rx, fmt in forms:
        if re.fullmatch(rx, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?")


def p_ts(s):
    if s is None:
        return None
    m = _TS.fullmatch(s.strip(" "))
    if not m:
        return None
    y, mo, d, hh, mi, ss, fr = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), int((fr or "").ljust(6, "0")))
    except ValueError:
        return None


_NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def p_money(s):
    if s is None or not _NUM.fullmatch(s.strip(" ")):
        return None
    v = Decimal(s.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(v) >= Decimal(10) ** 8 else v + Decimal("0.00")


def p_qty(s):
    if s is None or not _NUM.fullmatch(s.strip(" ")):
        return None
    v = int(Decimal(s.strip(" ")).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
    return v if -(2**63) <= v < 2**63 else None


def title(s):
    if s is None:
        return None
    out = []
    prev = None
    for ch in s:
        if ch.isalpha():
            starts = prev is None or not (prev.isalpha() or prev.isnumeric() or prev == "'")
            out.append(ch.upper() if starts else ch.lower())
        else:
            out.append(ch)
        prev = ch
    return "".join(out)


def label(entity, r):
    g = r.get
    if entity == "customers":
        if blank(g("customer_id")):
            return "CUSTOMER_ID NULL"
        if blank(g("name")):
            return "NAME NULL"
        if p_date(g("signup_date")) is None:
            return "INVALID DATE"
    elif entity == "products":
        if blank(g("product_id")):
            return "PRODUCT_ID NULL"
        if blank(g("product_name")):
            return "PRODUCT_NAME NULL"
        if blank(g("category")):
            return "CATEGORY NULL"
        p = p_money(g("price"))
        if p is None:
            return "INVALID PRICE"
        if p < 0:
            return "NEGATIVE PRICE"
    elif entity == "orders":
        if blank(g("order_id")):
            return "ORDER_ID NULL"
        if blank(g("customer_id")):
            return "CUSTOMER_ID NULL"
        if p_date(g("order_date")) is None:
            return "INVALID DATE"
        a = p_money(g("total_amount"))
        if a is None:
            return "INVALID AMOUNT"
        if a < 0:
            return "NEGATIVE AMOUNT"
    elif entity == "order_items":
        if blank(g("order_item_id")):
            return "ORDER_ITEM_ID NULL"
        if blank(g("order_id")):
            return "ORDER_ID NULL"
        if blank(g("product_id")):
            return "PRODUCT_ID NULL"
        q = p_qty(g("quantity"))
        if q is None:
            return "INVALID QUANTITY"
        if q <= 0:
            return "NON-POSITIVE QUANTITY"
    else:
        if blank(g("activity_id")):
            return "ACTIVITY_ID NULL"
        if blank(g("customer_id")):
            return "CUSTOMER_ID NULL"
        if blank(g("activity_type")):
            return "ACTIVITY_TYPE NULL"
        if p_ts(g("activity_time")) is None:
            return "INVALID TIMESTAMP"
    return "VALID"


def cleanse(entity, r):
    g = r.get
    if entity == "customers":
        return strip(g("customer_id")), (title(strip(g("name"))), title(strip(g("city"))), p_date(g("signup_date")))
    if entity == "products":
        return strip(g("product_id")), (strip(g("product_name")), title(strip(g("category"))), p_money(g("price")))
    if entity == "orders":
        return strip(g("order_id")), (strip(g("customer_id")), p_date(g("order_date")), p_money(g("total_amount")))
    if entity == "order_items":
        return strip(g("order_item_id")), (strip(g("order_id")), strip(g("product_id")), p_qty(g("quantity")))
    return strip(g("activity_id")), (strip(g("customer_id")), strip(g("activity_type")).lower(), p_ts(g("activity_time")))


def simulate(feeds: dict[str, list[dict]]) -> dict:
    """Run the warehouse batch by batch; returns its tables as lists of dicts."""
    by_time = {e: defaultdict(list) for e in ORDER}
    times = set()
    for e in ORDER:
        for r in feeds[e]:
            by_time[e][r["changed_at"]].append(r)
            times.add(r["changed_at"])
    validated = {e: {} for e in ORDER}  # key -> [values, load_ts]
    quarantine = {e: [] for e in ORDER}
    changes = {e: [] for e in ORDER}
    labels = []
    versions = []  # dicts
    current = {}  # customer_id -> index in versions
    products = {}  # product_id -> dict
    product_runs = {}  # product_key -> (product_id, created_at), removed rows included
    dates = {}
    activities = {}
    fact = {}
    fact_changes = []
    next_key = defaultdict(int)

    def issue(kind):
        next_key[kind] += 1
        return next_key[kind]

    for t in sorted(times):
        batch_changes = {}
        for e in ORDER:
            rows = by_time[e].get(t, [])
            winners = {}
            for r in sorted(rows, key=lambda r: (r["file_name"], r["file_row"])):
                lab = label(e, r)
                if r["_action"] == "INSERT":
                    labels.append((e, lab))
                    if lab != "VALID":
                        q = {c: r[c] for c in COLUMNS[e]}
                        if e == "customers":
                            q["signup_date"] = p_date(r["signup_date"])
                        q.update(load_timestamp=t, error_message=lab)
                        quarantine[e].append(q)
                if lab == "VALID":
                    k, vals = cleanse(e, r)
                    winners[k] = (r["_action"], vals)
            out = []
            table = validated[e]
            for k, (action, vals) in winners.items():
                before = table.get(k)
                if action == "INSERT":
                    if before is None:
                        table[k] = [vals, t]
                        out.append((k, vals, t, "INSERT", False))
                    elif before[0] != vals:
                        out.append((k, before[0], before[1], "DELETE", True))
                        out.append((k, vals, before[1], "INSERT", True))
                        table[k] = [vals, before[1]]
                elif before is not None:
                    out.append((k, before[0], before[1], "DELETE", False))
                    del table[k]
            changes[e].extend((k, v, lt, a, u, t) for k, v, lt, a, u in out)
            batch_changes[e] = out

        # Customers: type 2 history.
        for k, vals, _lt, action, upd in batch_changes["customers"]:
            if action == "DELETE" and upd:
                continue
            if k in current:
                v = versions[current.pop(k)]
                v["effective_to"], v["is_current"] = t, False
            if action == "INSERT":
                versions.append(dict(customer_key=issue("c"), customer_id=k, name=vals[0], city=vals[1],
                                     signup_date=vals[2], effective_from=t, effective_to=OPEN_END, is_current=True))
                current[k] = len(versions) - 1
        # Products: type 1.
        for k, vals, _lt, action, upd in batch_changes["products"]:
            if action == "DELETE":
                if not upd:
                    products.pop(k, None)
                continue
            if upd and k in products:
                products[k].update(product_name=vals[0], category=vals[1], price=vals[2], updated_at=t)
            else:
                products[k] = dict(product_key=issue("p"), product_id=k, product_name=vals[0], category=vals[1],
                                   price=vals[2], created_at=t, updated_at=t)
                product_runs[products[k]["product_key"]] = (k, t)
        # Dates.
        for _k, vals, _lt, action, _u in batch_changes["orders"]:
            if action == "INSERT" and vals[1] is not None and vals[1] not in dates:
                dates[vals[1]] = issue("d")
        # Activities.
        for k, vals, _lt, action, upd in batch_changes["user_activity"]:
            if action == "DELETE":
                if not upd:
                    activities.pop(k, None)
                continue
            ck = versions[current[vals[0]]]["customer_key"] if vals[0] in current else None
            key = activities[k]["activity_key"] if (upd and k in activities) else issue("a")
            activities[k] = dict(activity_key=key, activity_id=k, customer_key=ck, activity_type=vals[1],
                                 activity_time=vals[2], customer_id=vals[0])
        # Fact.
        before_fact = {}
        orders = validated["orders"]
        items = batch_changes["order_items"]
        for k, vals, _lt, action, _u in [x for x in items if x[3] == "DELETE"] + [x for x in items if x[3] == "INSERT"]:
            order_id, product_id, qty = vals
            if order_id not in orders:
                continue
            fk = f"ORD-{order_id}-{k}"
            before_fact.setdefault(fk, dict(fact[fk]) if fk in fact else None)
            if action == "DELETE":
                fact.pop(fk, None)
                continue
            ocust, odate, oamount = orders[order_id][0]
            ck = versions[current[ocust]]["customer_key"] if ocust in current else None
            prod = products.get(product_id)
            row = dict(fact_order_key=fk, order_id=order_id, customer_key=ck,
                       product_key=prod["product_key"] if prod else None, order_date=odate, order_item_id=k,
                       quantity=qty, total_amount=oamount, record_type="ORDER", activity_id=None,
                       activity_time=None, activity_type=None,
                       gross_amount=(qty * prod["price"]) if prod else None,
                       created_at=before_fact[fk]["created_at"] if before_fact[fk] else t, updated_at=t)
            fact[fk] = row
        for fk, old in before_fact.items():
            new = fact.get(fk)
            strip_audit = lambda r: None if r is None else {c: v for c, v in r.items() if c not in ("created_at", "updated_at")}
            o, n = strip_audit(old), strip_audit(new)
            if o == n:
                continue
            if o is not None and n is not None:
                fact_changes.append(dict(o, _action="DELETE", _is_update=True, changed_at=t))
                fact_changes.append(dict(n, _action="INSERT", _is_update=True, changed_at=t))
            elif n is not None:
                fact_changes.append(dict(n, _action="INSERT", _is_update=False, changed_at=t))
            else:
                fact_changes.append(dict(o, _action="DELETE", _is_update=False, changed_at=t))

    val_rows = {}
    for e in ORDER:
        cols = COLUMNS[e]
        val_rows[e] = [dict(zip(cols, (k, *v)), load_timestamp=lt) for k, (v, lt) in validated[e].items()]
    change_rows = {}
    for e in ORDER:
        cols = COLUMNS[e]
        change_rows[e] = [
            dict(zip(cols, (k, *v)), load_timestamp=lt, _action=a, _is_update=u, changed_at=t)
            for k, v, lt, a, u, t in changes[e]
        ]
    return dict(
        validated=val_rows,
        quarantine=quarantine,
        changes=change_rows,
        labels=labels,
        dim_customers=versions,
        dim_products=list(products.values()),
        product_runs=product_runs,
        dim_date=dates,
        dim_user_activity=list(activities.values()),
        fact=list(fact.values()),
        fact_changes=fact_changes,
    )


# KPIs over the model's star schema ----------------------------------------------

def r2(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _div(a, b):
    return None if a is None or not b else Decimal(a) / Decimal(b)


def monthly(sim):
    dates = sim["dim_date"]
    groups = defaultdict(list)
    for f in sim["fact"]:
        if f["record_type"] == "ORDER" and f["order_date"] in dates:
            d = f["order_date"]
            groups[(d.year, d.month, (d.month - 1) // 3 + 1)].append(f)
    out = []
    for (y, m, q), fs in sorted(groups.items()):
        rev = sum(f["total_amount"] for f in fs)
        grosses = [f["gross_amount"] for f in fs if f["gross_amount"] is not None]
        custs = {f["customer_key"] for f in fs if f["customer_key"] is not None}
        out.append(dict(year=y, month=m, quarter=q, total_orders=len({f["order_id"] for f in fs}),
                        unique_customers=len(custs), total_units_sold=sum(f["quantity"] for f in fs),
                        _rev=rev, total_revenue=r2(rev), total_gross_amount=r2(sum(grosses)) if grosses else None,
                        avg_order_value=r2(_div(rev, len(fs))), revenue_per_customer=r2(_div(rev, len(custs)))))
    return out


def trends(sim):
    rows = monthly(sim)
    out = []
    for i, r in enumerate(rows):
        prev = rows[i - 1]["total_revenue"] if i else None
        window = [x["total_revenue"] for x in rows[max(0, i - 2): i + 1]]
        ytd = sum(x["total_revenue"] for x in rows[: i + 1] if x["year"] == r["year"])
        out.append(dict(year=r["year"], month=r["month"], quarter=r["quarter"], total_orders=r["total_orders"],
                        unique_customers=r["unique_customers"], total_units_sold=r["total_units_sold"],
                        total_revenue=r["total_revenue"], total_gross_revenue=r["total_gross_amount"],
                        prev_month_revenue=prev,
                        revenue_growth_pct=r2(_div((r["total_revenue"] - prev) * 100, prev)) if prev else None,
                        rolling_3m_avg_revenue=r2(_div(sum(window), len(window))), ytd_revenue=ytd))
    return out


def tier(spend, orders):
    if spend is not None and spend >= 150000 and orders >= 3:
        return "PLATINUM"
    if spend is not None and spend >= 80000 and orders >= 2:
        return "GOLD"
    if spend is not None and spend >= 30000:
        return "SILVER"
    return "BRONZE"


def lifetime(sim, today):
    by_key = defaultdict(list)
    for f in sim["fact"]:
        if f["record_type"] == "ORDER" and f["customer_key"] is not None:
            by_key[f["customer_key"]].append(f)
    out = []
    for v in sim["dim_customers"]:
        if not v["is_current"]:
            continue
        fs = by_key.get(v["customer_key"], [])
        orders = len({f["order_id"] for f in fs})
        rev = sum(f["total_amount"] for f in fs) if fs else None
        grosses = [f["gross_amount"] for f in fs if f["gross_amount"] is not None]
        first = min((f["order_date"] for f in fs), default=None)
        last = max((f["order_date"] for f in fs), default=None)
        months = (last.year - first.year) * 12 + last.month - first.month + 1 if fs else None
        out.append(dict(customer_id=v["customer_id"], name=v["name"], city=v["city"], signup_date=v["signup_date"],
                        days_since_signup=(today - v["signup_date"]).days, total_orders=orders,
                        total_items_purchased=sum(f["quantity"] for f in fs) if fs else None,
                        total_spend=r2(rev), total_gross_amount=r2(sum(grosses)) if grosses else None,
                        avg_order_value=r2(_div(rev, len(fs))), first_order_date=first, last_order_date=last,
                        customer_lifetime_days=(last - first).days if fs else None,
                        avg_monthly_spend=r2(_div(rev, months)), customer_tier=tier(r2(rev), orders)))
    return out


def product_performance(sim):
    by_key = defaultdict(list)
    for f in sim["fact"]:
        if f["record_type"] == "ORDER" and f["product_key"] is not None:
            by_key[f["product_key"]].append(f)
    rows = []
    for p in sim["dim_products"]:
        fs = by_key.get(p["product_key"], [])
        grosses = [f["gross_amount"] for f in fs if f["gross_amount"] is not None]
        gross = sum(grosses) if grosses else None
        rows.append(dict(product_id=p["product_id"], product_name=p["product_name"], category=p["category"],
                         unit_price=p["price"], total_orders=len({f["order_id"] for f in fs}),
                         unique_buyers=len({f["customer_key"] for f in fs if f["customer_key"] is not None}),
                         total_units_sold=sum(f["quantity"] for f in fs) if fs else None, _gross=gross,
                         total_gross_revenue=r2(gross),
                         total_order_revenue=r2(sum(f["total_amount"] for f in fs)) if fs else None,
                         avg_quantity_per_order=r2(_div(sum(f["quantity"] for f in fs), len(fs))) if fs else None))
    total = sum(r["_gross"] for r in rows if r["_gross"] is not None) if any(r["_gross"] is not None for r in rows) else None

    def rank(r, pool):
        # NULL sums first, then larger sums; ties share a rank.
        if r["_gross"] is None:
            return 1
        return 1 + sum(1 for x in pool if x["_gross"] is None or x["_gross"] > r["_gross"])

    for r in rows:
        r["revenue_rank"] = rank(r, rows)
        r["category_revenue_rank"] = rank(r, [x for x in rows if x["category"] == r["category"]])
        r["revenue_contribution_pct"] = r2(_div(r["_gross"] * 100, total)) if r["_gross"] is not None else None
    return rows


def activity_insights(sim, today):
    by_key = defaultdict(list)
    for a in sim["dim_user_activity"]:
        if a["customer_key"] is not None:
            by_key[a["customer_key"]].append(a)
    out = []
    for v in sim["dim_customers"]:
        acts = by_key.get(v["customer_key"]) if v["is_current"] else None
        if not acts:
            continue
        n = len(acts)
        cnt = lambda t: sum(1 for a in acts if a["activity_type"] == t)
        last = max(a["activity_time"] for a in acts)
        days = (today - last.date()).days
        status = "HIGHLY ACTIVE" if days <= 30 else "ACTIVE" if days <= 90 else "AT RISK" if days <= 180 else "INACTIVE"
        out.append(dict(customer_id=v["customer_id"], name=v["name"], city=v["city"], total_activities=n,
                        purchase_count=cnt("purchase"), view_count=cnt("view"), login_count=cnt("login"),
                        logout_count=cnt("logout"), first_activity_time=min(a["activity_time"] for a in acts),
                        last_activity_time=last, days_since_last_activity=days,
                        purchase_conversion_rate=float(r2(Decimal(cnt("purchase")) * 100 / n)),
                        engagement_status=status))
    return out
