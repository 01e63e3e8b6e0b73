"""An independent, plain-Python reading of the listing-feed rules, used to
check the Spark parser line by line."""

from __future__ import annotations

import datetime as dt
import re

NULLS = {"", "NA", "N/A", "null", "None", "nan"}


def split_fields(line: str) -> list[str] | None:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
            if i == n:
                fields.append("")
                return fields
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def _num(text, integer=False):
    if text is None:
        return True, None
    pat = r"[+-]?[0-9]+" if integer else r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
    if not re.fullmatch(pat, text):
        return False, None
    return True, int(text) if integer else float(text)


def parse_line(line: str):
    """(record fields, None) for an accepted line, (None, reason) otherwise."""
    f = split_fields(line)
    if f is None or len(f) != 10:
        return None, "field_count"
    f = [None if v in NULLS else v for v in f]
    if f[0] is None or not re.fullmatch(r"[0-9]+", f[0]) or int(f[0]) >= 2**63:
        return None, "bad_id"
    ok_a, acc = _num(f[4], integer=True)
    ok_b, bath = _num(f[5])
    ok_c, bedr = _num(f[6])
    ok_d, beds = _num(f[7])
    price_text = None if f[8] is None else re.sub(r"^\$", "", f[8]).replace(",", "")
    ok_e, price = _num(price_text)
    if not (ok_a and ok_b and ok_c and ok_d and ok_e):
        return None, "bad_number"
    ts = f[9]
    try:
        if ts is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts):
            raise ValueError
        stamp = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, "bad_timestamp"
    return (int(f[0]), f[1], f[2], f[3], acc, bath, bedr, beds, price, stamp), None
