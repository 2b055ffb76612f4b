"""Tests for column expressions. All JSON is synthetic; much of it is deliberately malformed."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.types import ArrayType, StructType

from visitloom.functions.arithmetic import percentage
from visitloom.functions.draws import uniform_draw
from visitloom.functions.json_text import decode
from visitloom.functions.money import sum_micros_as_units, sum_units
from visitloom.periods import Period
from visitloom.runtime import create_local_dataframe

RECORD_SCHEMA = StructType().add("n", "long").add("s", "string")


def decode_texts(spark, texts, data_type=RECORD_SCHEMA):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(decode(col("text"), data_type)).collect()]


def test_percentage_rounds_exact_ratio_half_away_from_zero(spark):
    pairs = [(part, total) for part in range(-60, 61) for total in (3, 7, 800, 20_000)]
    df = create_local_dataframe(spark, pairs, "part long, whole long")
    for part, total, pct in df.select(
        "*", percentage(col("part"), col("whole"))
    ).collect():
        assert pct == float(
            (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_sum_units_avoids_floating_point_error(spark):
    df = create_local_dataframe(spark, [(0.1,), (0.2,), (None,)], "revenue double")
    assert df.agg(sum_units("revenue")).first()[0] == 0.3


def test_sum_micros_does_not_overflow(spark):
    df = create_local_dataframe(spark, [(2**62,)] * 4, "micros long")
    assert df.agg(sum_micros_as_units(col("micros"))).first()[0] == 2**64 / 1e6


def test_draws_are_uniform_and_independent_across_salts(spark):
    draws_df = spark.range(20_000).select(
        *[uniform_draw(name, ["id"]).alias(name) for name in "ab"]
    )
    mean, low, high = draws_df.agg(avg("a"), F.min("a"), F.max("a")).first()
    assert 0 <= low < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(draws_df.corr("a", "b")) < 0.03


@pytest.mark.parametrize("start", ["20170201", "2017011", "20160230", "2016-8-1"])
def test_period_rejects_invalid_or_reversed_dates(start):
    with pytest.raises(ValueError):
        Period(start, "20170131")


def test_decode_long_accepts_only_64_bit_integers(spark):
    valid = {"7": 7, '"-7"': -7, '"\\u0037"': 7}
    valid |= {str(bound): bound for bound in (2**63 - 1, -(2**63))}
    invalid = [
        str(2**63),
        "7.0",
        "1e3",
        '" 7"',
        '"7\\n"',
        '""',
        '"n/a"',
        "true",
        "[7]",
        "{}",
        "null",
    ]
    rows = decode_texts(
        spark, [f'{{"n": {value}, "s": "kept"}}' for value in [*valid, *invalid]]
    )
    assert [row.n for row in rows] == [*valid.values(), *[None] * len(invalid)]
    assert {row.s for row in rows} == {"kept"}


def test_decode_struct_returns_null_unless_single_valid_json_object(spark):
    texts = [
        *(
            None,
            "",
            "null",
            "7",
            "[]",
            '[{"n": 1}]',
            "{'n': 1}",
            "{n: 1}",
            '{"n": 1',
            '{"n": 1,}',
        ),
        *(
            '{"n": 1} x',
            '{"n": 1}{"n": 2}',
            '{"n": 1},{"n": 2}',
            '{"n": 1}]',
            '{"n": 1}]}',
        ),
        *('{"n": NaN}', '{"n": 01}', '{"s": "\\q", "n": 1}', '{"s": "a\nb", "n": 1}'),
    ]
    assert decode_texts(spark, texts) == [None] * len(texts)


def test_decode_array_returns_all_elements_or_null(spark):
    element = StructType().add("flag", "boolean").add("inner", RECORD_SCHEMA)
    invalid = [
        '{"flag": true}',
        '[{"flag": true}, {"fl',
        '[{"flag": true}, 3]',
        "[{}, null]",
    ]
    invalid += [
        '[{"flag": true}]],"x":[[1]',
        '[{"flag": true}]],"end_of_body":true} junk',
    ]
    mistyped = '[{"flag": "true", "inner": 5}, {"flag": true, "inner": {"n": "2"}}]'
    *rejected, empty, parsed = decode_texts(
        spark, [*invalid, "[]", mistyped], ArrayType(element)
    )
    assert rejected == [None] * len(invalid)
    assert empty == []
    assert parsed == [(None, None), (True, (2, None))]


def test_decode_matches_python_json_on_fuzzed_input(spark):
    rng, texts = random.Random(1), []
    for _ in range(4000):
        chars = list('{"n": 12, "x": {"y": [1, "z", null]}, "s": "a\\"b\\u00e9"}')
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice([*'{}[]",:\\ 0a\n', ""])
        texts.append("".join(chars))
    document = '{"a": [{"n": 7}], "x": [{"n": 8, "y": [[1], 2]}], "body": [{"n": 9}]}'
    texts += [
        document[start:end] for end in range(len(document) + 1) for start in range(end)
    ]
    tokens = [
        "]",
        "}",
        ",",
        "[",
        '"x":',
        '"body":',
        '"end_of_body":true',
        '{"n": 2}',
        " ",
        '"',
    ]
    texts += ['{"n": 1}]' + "".join(suffix) for suffix in product(tokens, repeat=4)]

    def decode_with_python(text):
        try:
            record = json.loads(text)
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        number = str(record.get("n"))
        return [int(number) if re.fullmatch(r"-?[0-9]+", number) else None]

    assert [row and [row.n] for row in decode_texts(spark, texts)] == list(
        map(decode_with_python, texts)
    )
