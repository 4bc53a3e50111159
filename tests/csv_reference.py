"""Plain-Python reading of CSV export lines, used as a brute-force check."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

from trackframe.schema import column_for_header

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def files(rows):
    by_file = defaultdict(list)
    for name, no, line in rows:
        by_file[name].append((no, line))
    return {k: sorted(v) for k, v in by_file.items()}


def parse(rows):
    """(file, line_no, header columns, fields, sep) of every non-blank data line."""
    out = []
    for name, lines in files(rows).items():
        header = lines[0][1]
        sep = ";" if ";" in header else ","
        cols = [column_for_header(h) for h in next(csv.reader([header], delimiter=sep))]
        for no, line in lines[1:]:
            if line.strip() == "":
                continue
            fields = [f if f != "" else None for f in next(csv.reader([line], delimiter=sep))]
            out.append((name, no, cols, fields, sep))
    return out


def value(cols, fields, col):
    if col not in cols:
        return None
    i = cols.index(col)
    return fields[i] if i < len(fields) else None


def to_double(text):
    if text is None:
        return None
    t = text.strip()
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def to_int(text):
    v = to_double(text)
    if v is None:
        return None
    return int(v)
