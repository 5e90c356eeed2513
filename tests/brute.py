"""A plain-Python restatement of the delivered-file line rules, for checking the Spark reader."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_RANGES = {"tinyint": (-128, 127), "int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}

COLUMNS = {
    "ods_category": [("category_id", "int"), ("category_name", "string"), ("parent_id", "int")],
    "ods_user": [("user_id", "bigint"), ("user_name", "string"), ("gender", "tinyint"),
                 ("city", "string"), ("province", "string"), ("register_time", "string")],
    "ods_product": [("product_id", "bigint"), ("product_name", "string"), ("category_id", "int"),
                    ("price", "decimal"), ("brand", "string")],
    "ods_order": [("order_id", "bigint"), ("user_id", "bigint"), ("product_id", "bigint"),
                  ("order_amount", "decimal"), ("order_status", "tinyint"),
                  ("create_time", "string"), ("update_time", "string")],
}


def split(line: str) -> list[str]:
    """Read from left to right; a comma ends a field unless a double quote is open."""
    out, quoted = [""], False
    for ch in line:
        quoted ^= ch == '"'
        if ch == "," and not quoted:
            out.append("")
        else:
            out[-1] += ch
    return out


def value(raw: str | None) -> str | None:
    if raw is None:
        return None
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        return raw[1:-1].replace('""', '"')
    if raw in ("", r"\N"):
        return None
    return raw


def number(text: str | None, kind: str):
    if text is None:
        return None
    t = text.strip()
    if kind in INT_RANGES:
        if not re.fullmatch(r"[+-]?\d+", t):
            return None
        v = int(t)
        lo, hi = INT_RANGES[kind]
        return v if lo <= v <= hi else None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("100000000") else None


def parse_file(lines: list[str], table: str):
    """(line_no, row tuple, field count, problem) for every data line of one file."""
    cols = COLUMNS[table]
    header = ",".join(c for c, _ in cols)
    out = []
    for n, line in enumerate(lines, 1):
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 and text.startswith("﻿"):
            text = text[1:]
        if text == "" or (n == 1 and text == header):
            continue
        raw = split(text)
        vals = [value(raw[i]) if i < len(raw) else None for i in range(len(cols))]
        row = tuple(v if kind == "string" else number(v, kind) for v, (_, kind) in zip(vals, cols))
        problem = None
        if len(raw) != len(cols):
            problem = "field_count"
        else:
            for v, (_, kind) in zip(vals, cols):
                if kind != "string" and v not in (None, "") and number(v, kind) is None:
                    problem = "bad_number"
                    break
        out.append((n, row, len(raw), problem))
    return out
