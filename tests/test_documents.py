import json
import random
import re
from decimal import Decimal

from costloom.operators import documents
from costloom.sources import api_pages
from tests.rows import collect_sorted, make_df, sort_rows, make_page, table, values

# Synthetic edge-case keys and values.
KEYS = [
    "a",
    "A",
    "a b",
    "a-b",
    "a_b",
    "a.b",
    "a.b.c",
    "a.b.d.e",
    "é",
    "名前",
    "_x_",
    "s",
    "t",
    "drop",
    "",
    ".",
]
SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    2**63 - 1,
    2.5,
    -0.125,
    "",
    " \t ",
    " nan\n",
    "NaN",
    "12",
    "-",
    ' "ü"\n',
]


def random_value(rng, depth):
    roll = rng.random() if depth < 3 else 1
    if roll < 0.3:
        return {
            key: random_value(rng, depth + 1)
            for key in rng.sample(KEYS, rng.randint(0, 4))
        }
    if roll < 0.4:
        return [random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return rng.choice(SCALARS)


def reference_cell(value):
    if value is None or (isinstance(value, str) and value.strip() in ("", "nan")):
        return None, None
    if isinstance(value, str):
        return value, "string"
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text, {int: "bigint", float: "double"}.get(type(value), "string")


def reference_flatten(document, promote, exclude):
    grouped = {}
    for key, value in document.items():
        segments = key.split(".")
        if len(segments) == 1:
            grouped[key] = value
        else:
            grouped.setdefault(".".join(segments[:2]), {})[
                ".".join(segments[2:])
            ] = value
    candidates = []
    for key, value in grouped.items():
        if key in promote and isinstance(value, dict):
            candidates += [
                (True, f"{key}.{child}", child, child_value)
                for child, child_value in value.items()
            ]
        else:
            candidates.append((False, key, key, value))
    cells = {
        re.sub(r"[\W_]+", "_", key): reference_cell(value)
        for _, _, key, value in sorted(candidates)
    }
    return [(name, *cell) for name, cell in cells.items() if name not in exclude]


def make_documents_df(spark, texts):
    return make_df(spark, "number int, text string", list(enumerate(texts)))


def flatten_texts(spark, texts, **settings):
    return documents.flatten_documents(
        documents.explode_documents(make_documents_df(spark, texts), "text"), **settings
    )


def test_flatten_matches_python_reference_on_heterogeneous_documents(spark):
    rng = random.Random(7)
    settings = {"promote": ["s", "t"], "exclude": ["drop"]}
    random_docs = [
        {key: random_value(rng, 1) for key in rng.sample(KEYS, rng.randint(0, 12))}
        for _ in range(500)
    ]
    cells_df = flatten_texts(
        spark, map(json.dumps, random_docs), **settings
    ).selectExpr("number", documents.EXPLODE_CELLS_EXPR)
    expected = [
        (n, *cell)
        for n, doc in enumerate(random_docs)
        for cell in reference_flatten(doc, **settings)
    ]
    assert collect_sorted(cells_df) == sort_rows(expected)


def test_numbers_are_formatted_in_plain_decimal_notation(spark):
    numbers = ["1e3", "1.50", "1.5E-7", "-2e21", "123456789012345678901234567890"]
    cells_df = flatten_texts(
        spark, [f'{{"n": {number}}}' for number in numbers]
    ).selectExpr(documents.EXPLODE_CELLS_EXPR)
    expected = ["1000", "1.5", "0.00000015", f"{Decimal('-2e21'):f}", numbers[-1]]
    assert values(cells_df, "value", "value_type") == list(
        zip(expected, ["double"] * 4 + ["bigint"])
    )


def test_flatten_handles_duplicate_and_colliding_keys(spark):
    cells_df = flatten_texts(
        spark, ['{"k": 1, "k": 2, "a.b": 3, "a.b.": 4}']
    ).selectExpr(documents.EXPLODE_CELLS_EXPR)
    assert collect_sorted(cells_df, "column_name", "value") == [
        ("a_b", '{"":4}'),
        ("k", "2"),
    ]


def test_converts_documents_to_typed_table(spark):
    texts = [
        '{"s": {"a-b": true, "n": {"x": 1}}, "e": " ", "p.q.r": 2,'
        ' "size": 1, "ticket": 1, "id": 1}',
        '[{"size": 2.5, "ticket": "x", "number": "taken"}, 7, [{"id": 3}, [{"id": "too deep"}]]]',
        "not JSON",
        None,
    ]
    wide_df = documents.documents_to_table(
        make_documents_df(spark, texts), "text", promote=["s"]
    )
    assert wide_df.schema.simpleString() == (
        "struct<number:int,a_b:string,e:string,id:bigint,n:string,"
        "number__96901f54:string,p_q:string,size:double,ticket:string>"
    )
    assert values(wide_df) == [
        (0, "true", None, 1, '{"x":1}', None, '{"r":2}', 1.0, "1"),
        (1, None, None, None, None, "taken", None, 2.5, "x"),
        (1, None, None, 3, None, None, None, None, None),
    ]


def test_pivoted_table_matches_cells_of_saved_pages(spark, small_dir):
    pages_df = spark.read.parquet(f"{small_dir}/api_pages.parquet")
    flat_df = api_pages.flatten_items(
        api_pages.filter_page_items(api_pages.read_api_pages(pages_df))
    )
    wide_df = documents.pivot_cells(flat_df.select(*api_pages.ITEM_KEY, "cells"))
    parsers = {
        name: {"bigint": int, "double": float}.get(dtype, str)
        for name, dtype in wide_df.dtypes
    }
    cells = values(
        flat_df.selectExpr(*api_pages.ITEM_KEY, documents.EXPLODE_CELLS_EXPR)
    )
    assert {
        (*item_key, name): parsers[name](text)
        for *item_key, name, text, _ in cells
        if text is not None
    } == {
        (*row[:3], name): value
        for row in values(wide_df)
        for name, value in zip(wide_df.columns[3:], row[3:])
        if value is not None
    }


def test_keys_differing_only_in_case_keep_distinct_columns_across_batches(spark):
    first_df = documents.pivot_cells(
        flatten_texts(spark, ['{"name": "lower", "Name": "upper", "": "empty"}'])
    )
    column_by_value = {value: name for name, value in first_df.first().asDict().items()}
    assert (
        column_by_value["lower"] == "name"
        and len({name.lower() for name in first_df.columns}) == 4
    )
    second_df = documents.pivot_cells(
        flatten_texts(spark, ['{"Name": "upper"}']), existing_columns=first_df.columns
    )
    assert second_df.columns == ["number", column_by_value["upper"]]


def test_pivot_applies_declared_types_and_drops_null_columns(spark):
    flat_df = flatten_texts(
        spark, ['{"n": "many", "gone": null}', '{"n": 2, "gone": ""}', '{"n": 2.5}']
    )
    wide_df = documents.pivot_cells(
        flat_df, {"n": "bigint", "absent": "string"}, drop_null_columns=True
    )
    assert (wide_df.columns, values(wide_df, "n")) == (
        ["number", "n"],
        [(None,), (2,), (None,)],
    )


def test_inferred_types_preserve_integer_precision(spark):
    beyond_bigint = 10**25 + 1
    inexact_as_double = 2**53 + 1
    docs = [
        {"huge": beyond_bigint, "mixed": inexact_as_double, "whole": inexact_as_double},
        {"huge": 1, "mixed": 0.5},
    ]
    flat_df = flatten_texts(spark, map(json.dumps, docs))
    assert ("huge", str(beyond_bigint), "bigint") in values(
        flat_df.selectExpr(documents.EXPLODE_CELLS_EXPR)
    )
    wide_df = documents.pivot_cells(flat_df)
    assert collect_sorted(wide_df) == [
        (0, str(beyond_bigint), str(inexact_as_double), inexact_as_double),
        (1, "1", "0.5", None),
    ]


def test_fields_colliding_with_input_columns_get_separate_columns(spark):
    input_df = make_df(
        spark, "id int, body string", [(1, '[{"id": "a", "ID": "b", "n": "c"}, 0, {}]')]
    )
    wide_df = documents.documents_to_table(input_df, "body", index="n")
    assert collect_sorted(wide_df) == [(1, 1, "b", "a", "c"), (1, 2, None, None, None)]


def test_profile_counts_empty_documents(spark):
    flat_df = flatten_texts(spark, ['[{"a": 1, "b": null}, {"a": 1.5}, {}]'])
    assert collect_sorted(documents.profile_documents(flat_df, by=["number"])) == [
        (0, "a", "double", 3, 2, False),
        (0, "b", None, 3, 0, True),
    ]


def test_valid_page_requires_status_200_and_single_json_object(spark):
    valid_body = '{"jobs": [{"job_id": 1}]}'
    # The malformed bodies are synthetic test data.
    malformed_bodies = [
        valid_body[:-1],
        valid_body + "}",
        valid_body + " x",
        valid_body * 2,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    malformed_bodies += [
        valid_body.replace('"', "'"),
        valid_body.replace("1", "NaN"),
        valid_body.replace("1", "01"),
        "null",
        '""',
    ]
    malformed_bodies += [
        '{"jobs": [{"job_id": 1}], "other": [1,]}',
        '{"other": tru, "jobs": [{"job_id": 1}]}',
        " ",
    ]
    pages = [
        make_page(body, page_id=100 + i) for i, body in enumerate(malformed_bodies)
    ]
    pages += [
        make_page(valid_body, status=503, page_id=1),
        make_page(valid_body, status=None, page_id=2),
        make_page(None, page_id=3),
    ]
    pages += [
        make_page(f"\n {valid_body} ", page_id=4),
        make_page('{"jobs": 5, "Jobs": [{}], "runs": null}'),
        make_page("{}"),
    ]
    entries_df = api_pages.read_api_pages(table(spark, "api_pages", pages))
    assert values(api_pages.filter_page_items(entries_df), "page_id") == [(4,)]
    assert collect_sorted(
        api_pages.get_rejected_entries(entries_df), "page_id", "reason"
    ) == [
        (1, "status 503"),
        (2, "no status"),
        (3, "empty body"),
        *(
            (100 + i, "body is not one complete JSON object")
            for i in range(len(malformed_bodies))
        ),
    ]


def test_items_are_indexed_in_order_and_tagged_with_workspace_id(spark):
    body = {
        "jobs": [0, {"n": 1}, [{"n": 2}, None, [{"n": 9}], {"n": 3}], "{}", {"n": 4}],
        "runs": [{"n": 1}],
    }
    pages = [
        {
            **make_page(body),
            "endpoint_url": "https://adb-x.adb-42.adb-7.example.invalid",
        },
        make_page(body, workspace=None),
    ]
    items_df = api_pages.read_api_pages(table(spark, "api_pages", pages))
    actual = collect_sorted(
        items_df.selectExpr(
            "workspace_id", "items_key", "item_index", "int(document.n)"
        )
    )
    expected_items = [("jobs", n, n) for n in range(1, 5)] + [("runs", 1, 1)]
    assert actual == [
        (workspace, *item) for workspace in (None, "42") for item in expected_items
    ]


def test_type_inference_does_not_cast_string_values(spark, monkeypatch, set_conf):
    """Failed casts are slow even when they return null, so use strict casts to detect them."""
    set_conf({"spark.sql.ansi.enabled": "true"})
    original_widen_types = documents.widen_types

    def widen_with_strict_casts(cells, **measures):
        strict_measures = {
            name: sql.replace("try_cast", "cast") for name, sql in measures.items()
        }
        return original_widen_types(cells, **strict_measures)

    monkeypatch.setattr(documents, "widen_types", widen_with_strict_casts)
    input_df = make_df(spark, "body string", [('{"n": 1, "s": "text"}',)])
    result_df = documents.documents_to_table(input_df, "body")
    assert result_df.dtypes == [("n", "bigint"), ("s", "string")]


def test_page_items_are_parsed_without_intermediate_variant_array(spark):
    body = (
        '{"jobs": [{"k": 1}, 7, [{"k": 2}, null, [{"k": 9}], {"k": 3}], null, [], {}]}'
    )
    items_df = api_pages.read_api_pages(table(spark, "api_pages", [make_page(body)]))
    assert (
        "ArrayType(VariantType"
        not in items_df._jdf.queryExecution().analyzed().toString()
    )
    result_df = items_df.selectExpr(
        "item_index", "int(try_element_at(document, 'k')) AS k"
    )
    assert collect_sorted(result_df) == [(1, 1), (2, 2), (3, 3), (4, None)]
