"""Plain-Python statements of the JSON file rules, used as brute-force checks."""

from __future__ import annotations

import json


def single_value(content):
    try:
        return True, json.loads(content)
    except (ValueError, TypeError):
        return False, None


def records(files, suffix="json"):
    """(file_name, position, record) of valid files ending in suffix."""
    out = []
    for name, content in files:
        if not name.endswith(suffix):
            continue
        ok, value = single_value(content)
        if not ok:
            continue
        items = value if isinstance(value, list) else [value]
        for i, rec in enumerate(items):
            out.append((name, i, rec))
    return out


def merged(files):
    return [(n, p, r) for n, p, r in records(files) if not (isinstance(r, dict) and "name" in r)]


def leaf_paths(rec, prefix=""):
    if not isinstance(rec, dict):
        return []
    out = []
    for k, v in rec.items():
        path = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            out += leaf_paths(v, path)
        else:
            out.append(path)
    return out
