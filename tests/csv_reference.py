"""A plain Python reading of CSV line tables, used to check the Spark parser.

It walks each file character by character with the RFC 4180 state machine,
which is the definition the distributed parser must agree with.
"""

from __future__ import annotations

import re

INT_RE = re.compile(r"\A-?[0-9]+\Z")
LIMITS = {"int": 2**31, "bigint": 2**63}


def split_records(text: str):
    """Yield ``(first_line_index, record_text, fields)`` for a whole file."""
    i, n, line = 0, len(text), 0
    while i <= n:
        start_line = line
        fields, cur, raw_start = [], [], i
        state = "start"
        while i < n:
            ch = text[i]
            if state == "quoted":
                if ch == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    state = "after"
                else:
                    if ch == "\n":
                        line += 1
                    cur.append(ch)
                i += 1
                continue
            if ch == "\n":
                break
            if ch == ",":
                fields.append("".join(cur))
                cur, state = [], "start"
            elif state == "start" and ch == '"':
                state = "quoted"
            else:
                cur.append(ch)
                if state == "start":
                    state = "plain"
            i += 1
        fields.append("".join(cur))
        record = text[raw_start:i]
        yield start_line, record, fields
        i += 1
        line += 1
        if i > n:
            break


def fits(v, t):
    if v is None:
        return True
    return bool(INT_RE.match(v)) and -LIMITS[t] <= int(v) < LIMITS[t]


def parse_files(lines):
    """``lines``: iterable of (file_name, line_no, line). Returns (valid, invalid) lists."""
    files = {}
    for f, no, ln in lines:
        files.setdefault(f, []).append((no, ln))
    valid, bad = [], []
    for f, ls in files.items():
        ls.sort()
        texts = [ln[:-1] if ln.endswith("\r") else ln for _, ln in ls]
        header = texts[0]
        for first, record, fields in split_records("\n".join(texts)):
            if record == "" or record == header:
                continue
            vals = [v if v != "" else None for v in fields]
            line_no = ls[first][0]
            if len(vals) != 10:
                bad.append((f, line_no, len(vals), "field_count", record))
                continue
            ok = vals[0] is not None and fits(vals[0], "bigint")
            ok = ok and all(fits(vals[k], "int") for k in (4, 5, 6)) and fits(vals[7], "bigint")
            if not ok:
                bad.append((f, line_no, 10, "bad_number", record))
                continue
            def conv(v):
                return None if v is None else int(v)

            valid.append((f, line_no, int(vals[0]), vals[1], vals[2], vals[3], conv(vals[4]),
                          conv(vals[5]), conv(vals[6]), conv(vals[7]), vals[8], vals[9]))
    return valid, bad
