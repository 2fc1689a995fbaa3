"""CSV loads that detect types and widen a table's columns."""

import re

import pytest

from tillroll.session import unique_name
from tillroll.sinks.widening import load_csv, wider
from tillroll.sources import inference


def write(folder, name, text):
    (folder / name).write_text(text)
    return str(folder / name)


def test_columns_widen_and_texts_stay(spark, tmp_path):
    table, base = unique_name("wide"), str(tmp_path / "table")
    first = ("id,n,price,at,day,ok,code,later,it's `odd`\n1,2147483648,1.5,2011-01-02T10:00:00,2011-01-02,true,7,,1\n"
             "-2,1,2.50,2011-01-02T10:00:01.25,2011-02-28,false,12,,0\n")
    got = load_csv(spark, write(tmp_path, "1.csv", first), table, base)
    assert dict(got.dtypes) == {"id": "int", "n": "bigint", "price": "double", "at": "timestamp_ntz", "day": "date",
                                "ok": "boolean", "code": "int", "later": "string", "it's `odd`": "int"}
    second = 'new,ID,price,at,day,ok,code,later\n 1,3.5,TRUE,2011-01-02 10:00:00,31/02/2011,TRUE,007,5\n"",NaN,x,,,,,\n'
    got = load_csv(spark, write(tmp_path, "2.csv", second), table, base)
    assert got.columns == ["id", "n", "price", "at", "day", "ok", "code", "later", "it's `odd`", "new"]
    assert [k for _, k in got.dtypes] == ["double", "bigint", "string", "string", "string", "string", "string", "int", "int", "string"]
    rows = sorted(map(tuple, got.collect()), key=str)
    assert [r[2:7] + r[9:] for r in rows] == [
        ("2.50", "2011-01-02T10:00:01.25", "2011-02-28", "false", "12", None), ("1.5", "2011-01-02T10:00:00", "2011-01-02", "true", "7", None),
        ("TRUE", "2011-01-02 10:00:00", "31/02/2011", "TRUE", "007", " 1"), ("x", None, None, None, None, "")]
    same = load_csv(spark, write(tmp_path, "3.csv", second), table, base)
    assert same.count() == 6 and same.dtypes == got.dtypes


@pytest.mark.parametrize("values", [("9007199254740993", "0.5"), ("0.5", "9007199254740993")])
def test_numbers_that_a_double_would_change_become_text(spark, tmp_path, values):
    table = unique_name("wide")
    for i, value in enumerate(values):
        rows = load_csv(spark, write(tmp_path, f"{i}.csv", f"x\n{value}\n"), table, str(tmp_path / "table"))
    assert {r.x for r in rows.collect()} == set(values)
    both = load_csv(spark, write(tmp_path, "both.csv", "x\n" + "\n".join(values) + "\n"), unique_name("wide"), str(tmp_path / "both"))
    assert {r.x for r in both.collect()} == set(values)


def test_types_in_any_order():
    kinds = [None, "int", "bigint", "double", "boolean", "date", "timestamp_ntz", "string"]
    for a in kinds:
        for b in kinds:
            assert wider(a, b) == wider(b, a) and all(wider(wider(a, b), c) == wider(a, wider(b, c)) for c in kinds)


def test_other_tables_are_refused(spark, tmp_path):
    name = unique_name("other")
    spark.range(3).createTempView(name)
    with pytest.raises(ValueError):
        load_csv(spark, write(tmp_path, "x.csv", "id\n1\n"), name)


def test_forms_are_worked_out_by_the_same_code_for_any_number_of_columns(spark, monkeypatch):
    calls, form_of = [], inference.form_of
    monkeypatch.setattr(inference, "form_of", lambda value: calls.append(value) or form_of(value))
    texts = spark.createDataFrame([("1", None, "x", "2.5"), ("2147483648", None, "", None)], "a string, `b.c` string, `d``e` string, f string")
    assert inference.detect_types(texts) == {
        "a": ("bigint", "bigint"), "b.c": (None, "string"), "d`e": ("string", "string"), "f": ("double", "double")}
    assert len(calls) == 1
    assert set(inference.detect_types(texts.limit(0)).values()) == {(None, "string")}


def test_forms_of_texts(spark):
    forms = {
        inference.INT: ["0", "7", "-7", "2147483647", "-2147483648"],
        inference.EXACT: ["2147483648", "-2147483649", "9007199254740992", "-9007199254740992"],
        inference.LONG: ["9007199254740993", "9223372036854775807", "-9223372036854775808"],
        inference.NUMBER: ["0.5", "-0.0", "1.0E10", "1.5E-7", "NaN", "Infinity", "-Infinity"],
        inference.OTHER_NUMBER: ["-0", "1.50", "1E5", "100000000.0", "1.0E999", "0.1000000000000000055"],
        inference.BOOLEAN: ["true", "false"],
        inference.DATE: ["2012-02-29", "0001-01-01"],
        inference.TIME: ["2012-02-29T23:59:59", "2012-02-29T10:00:00", "2012-02-29T10:00:00.25", "2012-02-29T10:00:00.000001"],
        inference.OTHER_TIME: ["2012-02-29T10:00:00.0", "2012-02-29T10:00:00.250"],
        inference.TEXT: ["", " 1", "1 ", "1\n", "+1", "007", "9223372036854775808", "-9223372036854775809", ".5", "1.", "1e5", "1.5d", "nan",
                         "TRUE", "t", "2011-02-29", "2011-02-29T10:00:00", "2012-02-29T24:00:00", "2012-02-29T10:00:60", "2012-02-29 10:00:00",
                         "2012-02-29T10:00", "2012-02-29T10:00:00Z", "2012-02-29T10:00:00.0000001", "x"],
        0: [None]}
    texts = spark.createDataFrame([(form, text) for form, same in forms.items() for text in same], "form int, text string")
    assert texts.selectExpr("form", "text", f"{inference.form_of('text')} AS found").where("form <> found").collect() == []


def test_each_shape_is_matched_once():
    shapes = re.findall("rlike r'(.+?)'", inference.form_of("text"))
    assert shapes and len(shapes) == len(set(shapes))
