"""Text files of unknown shape, read from a landing folder."""

from tessera.functions.jsontext import object_fields


def test_fields_of_one_text():
    deep = "[" * 100_000 + "]" * 100_000
    cases = {
        '{"a": 1, "b": "x", "a": null, "c": {"d": 2}, "e": [], "f": -1.5e3, "g": true}':
            {"a": "other", "b": "string", "c": "nested", "e": "nested", "f": "number", "g": "other"},
        '"{\\"a\\": 1}"': {"a": "number"}, '"\\"{}\\""': {}, "{}": {}, " \t{ }\n": {}, "[1]": {}, "{'a': 1}": {}, '{"a": 1} x': {},
        '{"a": NaN}': {}, "": {}, '{"\\u0041": 1}': {"A": "number"}, f'{{"a": {deep}, "b": {{"x": 1}}, "c": 7}}':
            {"a": "nested", "b": "nested", "c": "number"}}
    for text, fields in cases.items():
        assert object_fields(text) == fields, text[:80]
    assert object_fields(None) == {}
