"""Masking by path in JSON documents, with made-up people."""

import json

import pytest

from veilframe.operators.mapping import mask_frame
from veilframe.operators.nested import mask_json
from veilframe.operators.rules import Rule, RuleError
from veilframe.operators.vocab import FakeVocabulary
from veilframe.sources.tables import read_table


def _rule(number, source, target, method):
    return Rule(number, "documents", source, target, method, "seed", "de_DE", True)


RULES = [_rule(1, "staff[].person.name", "staff[].person.name", "fake_name"), _rule(2, "staff[].pay", "staff[].band", "salary_bucket"), _rule(3, "owner", "owner", "fake_email")]


def test_only_mapped_values_change(spark, sf0001):
    vocab = FakeVocabulary(read_table(spark, sf0001, "fake_vocab"))
    documents = [
        '{"id": 7, "z": 1.50, "owner": "Jörg", "staff": [{"pay": "85k", "id": 1, "person": {"age": 3, "name": "Ann"}}, {"person": {"name": null}, "id": "2", "pay": 160000}, 5]}',
        '{"a": ["\\ud800", "\\u00e9/\\n"], "staff": {}}',
        '{"staff": [{"person": {"name": "no id"}}], "owner": "x"}',
        "not JSON", None, "[]", "",
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(documents)] * 2, "id int, text string, document string")
    got = mask_json(docs, "text", RULES, vocab)
    assert got.columns == docs.columns and got.count() == 2 * len(documents)
    texts = {r.id: r.text for r in got.collect()}
    users = spark.createDataFrame([(1, "x", "x"), (7, "x", "x")], "id long, name string, mail string")
    fakes = {r.id: r for r in mask_frame(users, [_rule(1, "name", "name", "fake_name"), _rule(2, "mail", "mail", "fake_email")], vocab).collect()}
    name, mail = json.dumps(fakes[1].name), json.dumps(fakes[7].mail)
    assert texts[0] == (
        f'{{"id":7,"z":1.50,"owner":{mail},"staff":[{{"band":"50k - 100k","id":1,"person":{{"age":3,"name":{name}}}}},'
        '{"person":{"name":null},"id":"2","band":"150k+"},5]}'
    )
    assert texts[1] == '{"a":["\\ud800","é/\\n"],"staff":{}}'
    assert texts[2] == '{"staff":[{"person":{"name":null}}],"owner":null}'
    assert [texts[i] for i in (3, 4, 5, 6)] == [None, None, "[]", None]


def test_targets_lie_beside_their_sources(spark, sf0001):
    docs = spark.createDataFrame([], "text string")
    with pytest.raises(RuleError):
        mask_json(docs, "text", [_rule(1, "a.b", "c", "fake_name")], None)
    with pytest.raises(RuleError):
        mask_json(docs, "text", [RULES[0], RULES[0]], None)
