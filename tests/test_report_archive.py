import json
import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st

from railcast.operators.flatten import column_keys, column_name
from railcast.plans import jobs
from railcast.schemas import REPORT_COLUMNS

from .conftest import data_root

#: Documents made up for the tests, with keys that column names do not take as they are.
DOCUMENTS = [
    {},
    {"a.b": 1, "a": {"b": 2, "B": "x", "": {"": "empty keys"}}},
    {"A": {"b": [1, {"c": None}], "quote's \"`": True, "e": {}}, "n": None, "s": ""},
    {"Head": {"Title": "t", "title": "u", "Headline": {"Information": [1], "Text": "kept"}}, "Head.Title": "dotted"},
    {"Head": {"Headline": {"Information": {"Item": ["gone"], "Kind": []}}}},
    {"é": 1, unicodedata.normalize("NFD", "é"): 2, "a b": 1.5, "^%~": "marks", "駅": "\U0001f689"},
]


def leaves(value, keys=()):
    for key, inner in value.items():
        if isinstance(inner, dict):
            yield from leaves(inner, (*keys, key))
        elif inner is not None and (*keys, key) not in [("Head", "Headline", "Information"), ("Head", "Headline", "Information", "Item")]:
            yield (*keys, key), inner


def expected(documents):
    return {(i, keys): value for i, document in documents for keys, value in leaves(document)}


def parsed(value, like):
    return value if isinstance(like, str) else json.loads(value)


@pytest.fixture()
def landed(spark, scratch_dir):
    bodies = [json.dumps(d, ensure_ascii=i % 2 == 0) for i, d in enumerate(DOCUMENTS)]
    rows = [(i, "u", 200, f"2024-0{1 + 2 * i}-01" if i < 4 else None, body) for i, body in enumerate(bodies)]
    rows += [rows[1], (90, "u", 404, "2024-01-01", '{"a": 1}'), (91, "u", 200, "2024-01-01", '{"a": 1},"x": 2'), (92, "u", 200, None, None)]
    frame = spark.createDataFrame(rows, "fetch_id long, url string, status int, fetched_at string, body string")
    frame.selectExpr("fetch_id", "url", "status", "cast(fetched_at AS timestamp) fetched_at", "body").write.parquet(f"{scratch_dir}/quake_reports.parquet")
    return scratch_dir


def test_every_value_survives_the_archive(spark, landed):
    got = jobs.wide_report_archive(spark, landed).collect()
    want = expected(enumerate(DOCUMENTS))
    assert {(r.fetch_id, tuple(r["keys"])): parsed(r.value, want[r.fetch_id, tuple(r["keys"])]) for r in got} == want
    assert len(got) == len(want)
    assert spark.table("railcast.report_archive").count() == len(DOCUMENTS)


def test_landed_reports_survive_the_archive(spark):
    root = data_root("odd")
    bodies = {}
    for row in spark.read.parquet(f"{root}/quake_reports.parquet").where("status = 200").collect():
        try:
            bodies[row.fetch_id] = json.loads(row.body)
        except (TypeError, ValueError):
            continue
    want = expected((i, d) for i, d in bodies.items() if isinstance(d, dict))
    got = jobs.wide_report_archive(spark, root).collect()
    assert {(r.fetch_id, tuple(r["keys"])): parsed(r.value, want[r.fetch_id, tuple(r["keys"])]) for r in got} == want


@pytest.mark.parametrize("job", [jobs.drop_unstable_columns, jobs.union_reports, jobs.quake_history_table])
def test_wide_tables_keep_every_column(spark, landed, job):
    rows = job(spark, landed).collect()
    assert len(rows) == len(DOCUMENTS) + 1
    got = {(r.fetch_id, tuple(column_keys(c))) for r in rows for c, v in r.asDict().items() if v is not None and c not in ("fetch_id", "fetched_at", "run_id")}
    assert got == set(expected(enumerate(DOCUMENTS)))


def test_documents_without_values(spark, scratch_dir):
    frame = spark.createDataFrame([(1, "u", 200, "{}"), (2, "u", 200, '{"a": {}}'), (3, "u", 200, "{} {}")], "fetch_id long, url string, status int, body string")
    frame.selectExpr("*", "timestamp '2024-01-01' AS fetched_at").write.parquet(f"{scratch_dir}/quake_reports.parquet")
    assert jobs.flatten_reports(spark, scratch_dir).collect() == []
    assert jobs.report_leaf_paths(spark, scratch_dir).collect() == []
    assert jobs.wide_report_archive(spark, scratch_dir).collect() == []
    for job in (jobs.drop_unstable_columns, jobs.union_reports, jobs.quake_history_table):
        assert job(spark, scratch_dir).count() == 2
    assert [r.fetch_id for r in jobs.report_rejects(spark, scratch_dir).collect()] == [3]


@given(st.lists(st.text(st.sampled_from("aAéÉ.%^~ _-\"`"), max_size=4), min_size=1, max_size=3), st.lists(st.text(st.sampled_from("aA.^"), max_size=3), min_size=1, max_size=3))
def test_column_names_are_reversible(keys, other):
    assert column_keys(column_name(keys, REPORT_COLUMNS)) == keys
    assert column_keys("Head.Title") == ["Head", "Title"]
    if keys != other:
        assert column_name(keys).lower() != column_name(other).lower()
