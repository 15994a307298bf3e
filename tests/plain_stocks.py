"""The stock analysis worked out one price at a time in plain Python with exact fractions."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

FACTS = ["last_report_publish_date", "assets", "equity", "last_reported_quarter", "profit_last_4q", "revenue_last_4q"]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def as_day(value):
    return value.date() if isinstance(value, dt.datetime) else value


def rounded(value, scale):
    """Half away from zero; None stays None."""
    if value is None:
        return None
    units = math.floor(abs(Fraction(value)) * 10**scale + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-scale)


def ratio(top, bottom, scale):
    return None if top is None or not bottom else rounded(Fraction(top) / Fraction(bottom), scale)


def times(a, b):
    return None if a is None or b is None else Fraction(a) * Fraction(b)


def month_start(year, months):
    return dt.date(year + months // 12, months % 12 + 1, 1)


def reports(folder):
    """Per stock: sorted report dates and the facts of each date."""
    typed = set()
    for r in table(folder, "period_reports"):
        label = re.fullmatch(r"(\d{4})(?:H([12])|Q([1-4]))?", r["period_label"].strip().upper())
        if label:
            year, half, quarter = label.groups()
            typed.add((r["stock_id"], int(year), 2 if half else 4 if quarter else 1, int(half or quarter or 1),
                       r["income"], r["profit"], r["assets"], r["equity"]))
    dated, quarters = defaultdict(list), defaultdict(list)
    for stock, year, per_year, number, income, profit, assets, equity in typed:
        months = 12 // per_year
        parts = range(months * (number - 1), months * number, 3)
        dated[stock, month_start(year, months * number)].append((per_year, assets, equity, month_start(year, parts[-1])))
        for part in parts:
            quarters[stock].append((4 * year + part // 3, rounded(Fraction(income, len(parts)), 0),
                                    rounded(Fraction(profit, len(parts)), 0)))
    out = defaultdict(list)
    for (stock, day), rows in sorted(dated.items()):
        last, best = max(r[3] for r in rows), max(rows, key=lambda r: r[:2])
        index = 4 * last.year + (last.month - 1) // 3
        year = [q for q in quarters[stock] if index - 4 < q[0] <= index]
        out[stock].append((day, dict(zip(FACTS, (day, best[1], best[2], last, sum(q[2] for q in year),
                                                 sum(q[1] for q in year)), strict=True))))
    return out


def rates(folder):
    latest = {}
    for r in table(folder, "fx_feed"):
        try:
            known = json.loads(r["payload"] or "", parse_float=Decimal, parse_int=Decimal)["rates"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(known, dict):
            latest[as_day(r["feed_day"])] = max(latest.get(as_day(r["feed_day"]), (r["fetched_at"], "", {})),
                                                (r["fetched_at"], r["payload"], known), key=lambda x: x[:2])
    out = {}
    for day, (_, _, known) in latest.items():
        for code, rate in known.items():
            if isinstance(rate, Decimal) and rate > 0:
                out[day, code.upper()] = max(out.get((day, code.upper()), Decimal(0)), rounded(1 / Fraction(rate), 2))
        out[day, "CZK"] = Decimal(1)
    return out


def analysis(folder, today):
    """One dict for each current price."""
    quotes = {}
    for r in table(folder, "daily_prices"):
        if r["price_date"] is not None:
            key = r["stock_id"], as_day(r["price_date"])
            quotes[key] = max(quotes.get(key, (r["loaded_at"], r["price"])), (r["loaded_at"], r["price"]))
    stocks = {r["stock_id"]: r for r in table(folder, "instruments")}
    splits = {(r["ticker"], as_day(r["last_unsplit_date"]), r["factor"]) for r in table(folder, "share_splits")}
    paid = defaultdict(list)
    for stock, day, *_, net in {(r["stock_id"], as_day(r["record_day"]), r["gross_amount"], r["fx_rate"], r["tax_rate"],
                                 r["net_amount"]) for r in table(folder, "dividend_payments")}:
        paid[stock].append((day, net))
    last = {}
    for (stock, day), (_, price) in sorted(quotes.items()):
        last[stock] = price
    facts, exchange, out = reports(folder), rates(folder), []
    for (stock, day), (_, raw) in quotes.items():
        row = dict.fromkeys(FACTS) | {"stock_id": stock, "b_date": day}
        listed = stocks.get(stock, {})
        for name in ("ticker", "shares", "report_currency", "market"):
            row[name] = listed.get(name)
        factor = math.prod(Fraction(f) for ticker, until, f in splits if ticker == row["ticker"] and until >= day)
        price = row["price"] = rounded(Fraction(raw) / factor, 2)
        at = bisect.bisect_right([d for d, _ in facts[stock]], day)
        if at:
            row |= facts[stock][at - 1][1]
        rate = row["exchange_rate"] = exchange.get((day, (row["report_currency"] or "").upper()))
        for name in ("assets", "equity", "profit_last_4q", "revenue_last_4q"):
            row[f"{name}_czk"] = rounded(times(row[name], rate), 0)
        equity, profit, revenue = (row[f"{n}_czk"] for n in ("equity", "profit_last_4q", "revenue_last_4q"))
        debt = row["debt_czk"] = None if equity is None else row["assets_czk"] - equity
        row["debt_percent"] = ratio(debt, equity, 2)
        row["roe"] = ratio(row["profit_last_4q"], row["equity"], 4)
        row["npm"] = ratio(row["profit_last_4q"], row["revenue_last_4q"], 4)
        worth = times(price, row["shares"])
        row["pe"], row["pb"], row["ps"] = (ratio(worth, x, 2) for x in (profit, equity, revenue))
        forward = row["dividends_total_netto_czk"] = rounded(sum(n for d, n in paid[stock] if day <= d <= today), 0)
        gain = row["change_percent"] = ratio(last[stock] + forward - price, price, 2)
        row["change_percent_pa"] = ratio(gain, today.year - day.year + 1, 2)
        year = [n for d, n in paid[stock] if d.year == day.year]
        row["dy"] = ratio(sum(year), price, 4) if year else None
        value = row["dy"] / (row["pe"] * row["pb"]) if row["dy"] and row["pe"] and row["pb"] else 0
        row["score"] = math.log(value) if value > 0 else None
        out.append(row)
    return out


def bands(days):
    """Per ticker: lowest score on days with modest return, highest on days without a loss."""
    scored = defaultdict(list)
    for r in days:
        if r["ticker"] is not None and r["score"] is not None:
            scored[r["ticker"]].append((r["change_percent_pa"], r["score"]))
    return [{"ticker": ticker, "buy_when_under": min((s for pa, s in rows if pa is not None and pa <= Decimal("0.2")), default=None),
             "sell_when_over": max((s for pa, s in rows if pa is not None and pa >= 0), default=None)}
            for ticker, rows in scored.items()]


def signal(days):
    """The latest score of each ticker quoted on the latest day, placed between its levels."""
    last, out = max(r["b_date"] for r in days), []
    now = {r["ticker"]: r["score"] for r in days if r["b_date"] == last}

    def cut(value):
        return None if value is None else Decimal(math.trunc(Decimal(value) * 100)).scaleb(-2)

    for level in bands(days):
        buy, sell = cut(level["buy_when_under"]), cut(level["sell_when_over"])
        if level["ticker"] in now and buy is not None and sell is not None:
            current = cut(now[level["ticker"]])
            placed = None if current is None or sell == buy else rounded(Fraction(2 * (buy - current)) / Fraction(sell - buy) + 1, 2)
            out.append({"ticker": level["ticker"], "buy_when_under": buy, "current": current, "sell_when_over": sell,
                        "ratio": placed})
    return out


def latest(days):
    rows = {}
    for r in days:
        if r["stock_id"] not in rows or r["b_date"] > rows[r["stock_id"]]["b_date"]:
            rows[r["stock_id"]] = r
    return list(rows.values())
