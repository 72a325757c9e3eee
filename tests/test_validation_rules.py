"""One rule broken at a time makes a drawing invalid. The record is made up for the tests."""

import json

from tessera.operators import sketches as sk

VALID = {"word": "ice cream", "countrycode": "DE", "recognized": True, "key_id": "1234567890123456",
         "timestamp": "2017-03-04 10:00:00 UTC", "drawing": [[[0, 255], [7, 8]], [[], []]]}
STILL_VALID = [{}, {"word": "été"}, {"recognized": 0}, {"recognized": 1.0}, {"timestamp": "junk"}, {"drawing": [[[1], [2]]]}]
BREAKING = [
    {"word": "cat7"}, {"word": "a-b"}, {"word": 3}, {"word": None},
    {"countrycode": "de"}, {"countrycode": "DEU"}, {"countrycode": "D"}, {"countrycode": 1},
    {"recognized": 2}, {"recognized": "true"}, {"recognized": None},
    {"key_id": "123456789012345"}, {"key_id": "12345678901234567"}, {"key_id": 1234567890123456}, {"key_id": "12345678901234x6"},
    {"drawing": []}, {"drawing": 1}, {"drawing": [[[1], [2], [3]]]}, {"drawing": [[[1, 2], [3]]]},
    {"drawing": [[[1.5], [2]]]}, {"drawing": [[[None], [2]]]}, {"drawing": [[[1], [2]], 5]},
]


def test_each_rule_alone(spark):
    changes = [(c, True) for c in STILL_VALID] + [(c, False) for c in BREAKING]
    lines = {json.dumps(VALID | c): valid for c, valid in changes}
    lines |= {json.dumps({k: v for k, v in VALID.items() if k != gone}): False for gone in ("word", "countrycode", "recognized", "key_id", "drawing")}
    lines |= {json.dumps(VALID)[:-3]: False, "": False, "[1]": False}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r["line"]: r["valid"] for r in sk.drawing_validation(df).collect()} == lines
