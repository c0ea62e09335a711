"""Files read in pieces give the same entries as files read whole."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from bundlelake.sources.large_files import last_opened

# Made-up bundles: braces, quotes and brackets in strings, other lists before and after the entries, odd elements.
PATIENT = {"resourceType": "Patient", "id": "p", "name": [{"text": 'a } "b" { ] \\'}], "n": {"x": [[1], {}]}}
NESTED = {"resourceType": "List", "id": "l", "entry": [{"item": {"reference": "Patient/p"}}, {"item": {}}]}
ENTRIES = [{"resource": PATIENT}, None, 3, "x}entry", {"resource": None}, {}, {"resource": NESTED}, {"fullUrl": "}"}]
BODIES = {
    "compact": json.dumps({"resourceType": "Bundle", "entry": ENTRIES}, separators=(",", ":")),
    "indented": json.dumps({"meta": {"tag": [{"code": "}"}], "a": {"b": {}}}, "link": [{"url": "u"}, {"url": "v"}],
                            "no}te": [{"entry": [{}]}], "entry": ENTRIES, "signature": {"who": {"id": "w"}},
                            "last": [{"entry": []}]}, indent=2) + "\n",
    "empty_list": '{"entry": []}',
    "no_list": '{"resourceType": "Patient", "contact": [{"entry": [{"a": 1}]}]}',
    "list_on_top": '[{"entry": [{"a": 1}]}, {"entry": []}]',
    "cut": json.dumps({"entry": ENTRIES})[:-1],
    "cut_in_string": json.dumps({"entry": ENTRIES})[:-4],
    "two_documents": '{"entry": [{"a": 1}]} {"entry": [{"a": 2}]}',
    "no_comma": '{"entry": [{"a": 1} {"a": 2}]}',
    "comma_at_end": '{"entry": [{"a": 1}, {"a": 2},]}',
    "wrong_bracket": '{"entry": [{"a": [1}], {"a": 2}]}',
    "text_after": '{"entry": [{"a": 1}]} x',
    "digits": '{"entry": [{"resource": {"resourceType": "Claim", "id": "c", "v": 0.12345678901234567890123456789}}]}',
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for name, body in BODIES.items():
        (folder / f"{name}.json").write_text(body, encoding="utf-8")
    many = [{"resource": {"resourceType": "Patient", "id": f"m{i}", "text": "{é}" * (i % 50)}} for i in range(2000)]
    (folder / "many.json").write_text(json.dumps({"entry": many}, ensure_ascii=False), encoding="utf-8")
    return str(folder)


def rows(df):
    text = F.to_json("entry")
    return sorted(((r[0].rsplit("/", 1)[1], r[1], r[2], r[3]) for r in
                   df.select("file_path", "pos", "file_reason", text).collect()), key=str)


def test_last_opened():
    assert last_opened('{"a": 1, "entry": [{"b": [', 0) == ('{"entry":[', "]}")
    assert last_opened('], "x": ["entry"], "meta": {"a": 1', 2) == ('{"meta":{', "}}")
    assert last_opened(', {"entry": [', 2) is None
    assert last_opened('[{"a": 1', 0) == ("[{", "}]")
