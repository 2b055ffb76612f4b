"""Tests for flattening undeclared fields. All JSON is synthetic; some is deliberately malformed."""

from collections import Counter

from tests.helpers import assert_same_rows
from visitloom import plans
from visitloom.operators.discovery import (
    discover_fields,
    flatten_discovered,
    unpivot_leaves,
)
from visitloom.runtime import create_local_dataframe

EXPECTED_LEAF_FIELDS = {
    '{"a": 1, "A": true, "x y": {"b`": {"c": "\\u00e9\\n"}}}': {
        "a": "1",
        "A": "true",
        "x y.b`.c": "é\n",
    },
    '{"a": {"b": [1,{"z":null}]}, "never": null}': {"a.b": '[1, {"z": null}]'},
    '{"a": "{\\"b\\": 5}", "a.b": -'
    + "9" * 45
    + "}": {"a": '{"b": 5}', "a.b": "-" + "9" * 45},
    '{"a": {"b": 1}, "a": 2, "A": {}, "_corrupt_record": ""}': {
        "a": "2",
        "_corrupt_record": "",
    },
    '{"a": 7}],"x":[{"y":1}': {},
    '{"a": 8}],"end_of_body":true} junk': {},
    '{"a": 9, "cut': {},
    None: {},
}
FIELD_NAMES = {
    "never",
    *(name for leaves in EXPECTED_LEAF_FIELDS.values() for name in leaves),
}


def test_flatten_creates_column_for_each_valid_json_leaf(spark, workspace):
    rows = [
        (n, "20170701", text, "mine") for n, text in enumerate(EXPECTED_LEAF_FIELDS)
    ]
    df = create_local_dataframe(spark, rows, "n int, date string, r string, r_a string")
    saved_df = workspace.save_table("flat", flatten_discovered(df, ["r", "absent"]))
    assert saved_df.columns[:3] == ["n", "date", "r_a"]
    expected = [
        (n, "mine", f"r_{name}", leaves.get(name))
        for n, leaves in enumerate(EXPECTED_LEAF_FIELDS.values())
        for name in FIELD_NAMES
    ]
    assert_same_rows(
        unpivot_leaves(workspace.table("flat"), ["n", "r_a"]).collect(), expected
    )
    assert discover_fields(df, ["r"]).count() == len(FIELD_NAMES)


def test_flatten_nested_structs_preserves_types(spark):
    schema = "r struct<a struct<b struct<c long>>, d array<int>>"
    df = create_local_dataframe(
        spark, [({"a": {"b": {"c": 5}}, "d": [1]},), (None,)], schema
    )
    flat_df = flatten_discovered(df, ["r"])
    assert flat_df.dtypes == [("r_a.b.c", "bigint"), ("r_d", "array<int>")]
    value_counts = Counter(row.value for row in unpivot_leaves(flat_df, []).collect())
    assert value_counts == {"5": 1, "[1]": 1, None: 2}


def test_flattened_non_null_counts_match_discovery(spark, data_dir):
    unpivoted_pdf = plans.flatten_discovered_fields_job(spark, data_dir).toPandas()
    fields_df = plans.discover_json_fields(spark, data_dir).select(
        "column_name", "non_null"
    )
    assert unpivoted_pdf.groupby("column_name").value.count().to_dict() == dict(
        fields_df.collect()
    )
