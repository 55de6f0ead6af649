"""A plain-Python reading of the export rules, used to test the Spark parser."""

from __future__ import annotations

import datetime as dt
import re

HEADER = "ticker;open;close;low;high;volume;date;exchange;name;sector;industry"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
MISSING = re.compile(r"\s*([nN]/[aA])?\s*")


def split_fields(s: str) -> list[str]:
    """Split on ';'; a field that starts with a quote and whose closing quote
    is followed by ';' or the end is one quoted field."""
    out, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if s[j] == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(s[j])
                j += 1
            if closed and (j + 1 == n or s[j + 1] == ";"):
                out.append("".join(buf))
                i = j + 1
                if i == n:
                    return out
                i += 1
                continue
        k = s.find(";", i)
        if k < 0:
            out.append(s[i:])
            return out
        out.append(s[i:k])
        i = k + 1


def parse(line: str):
    """Return ('header', None), ('valid', fields) or ('malformed', reason)."""
    s = line.strip(" \t\r\n")
    if s.lower() == HEADER:
        return "header", None
    if s == "":
        return "malformed", "empty"
    f = split_fields(s)
    if len(f) != 11:
        return "malformed", "field_count"
    if f[0] == "":
        return "malformed", "no_ticker"
    try:
        if not ISO.fullmatch(f[6]):
            raise ValueError
        day = dt.date.fromisoformat(f[6])
    except ValueError:
        return "malformed", "bad_date"
    for v in f[1:5]:
        if v != "" and not DECIMAL.fullmatch(v):
            return "malformed", "bad_number"
    if f[5] != "" and (not WHOLE.fullmatch(f[5]) or abs(int(f[5])) >= 2**63):
        return "malformed", "bad_number"
    prices = [None if v == "" else float(v) for v in f[1:5]]
    volume = None if f[5] == "" else int(f[5])
    sector = None if MISSING.fullmatch(f[9]) else f[9]
    industry = None if MISSING.fullmatch(f[10]) else f[10]
    return "valid", (f[0], *prices, volume, day, f[7], f[8], sector, industry)
