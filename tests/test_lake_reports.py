"""Raw-lake field inventory against a plain-Python JSON walk, and the serving export."""

import datetime as dt
import json

from roadlake.plans import inputs, reports
from tests.conftest import data_dir


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def test_raw_field_inventory_matches_python(spark):
    folder = data_dir("sf0.01")
    got = {r.field_name: (r.lines, list(r.json_types)) for r in reports.raw_field_inventory(spark, folder).collect()}
    want = {}
    for row in inputs.raw_lines(spark, folder).select("line").collect():
        try:
            obj = json.loads(row.line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for name, value in obj.items():
            lines, kinds = want.setdefault(name, [0, set()])
            want[name][0] = lines + 1
            kinds.add(_kind(value))
    assert got == {k: (v[0], sorted(v[1])) for k, v in want.items()}
