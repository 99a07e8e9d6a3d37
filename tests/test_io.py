"""Headed text files of made-up rows are read back as they were written, and approximate jobs keep their bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fiscalflow.plans import withholding
from fiscalflow.sources import exports, io


@pytest.fixture
def files(tmp_path):
    made = {
        "cash_2022.txt": "ruc\tamount\n0001\t 12,5\n0002\t\n",
        "cash_2023.txt": "amount\tRUC_ID\n7\t0003\n",
        "notes_2023.txt": "ruc\tamount\textra\n0001\t-1\tx\n",
    }
    for name, text in made.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in made]


def test_every_column_stays_text(spark, files):
    df = io.read_delimited(spark, files[0])
    assert set(dict(df.dtypes).values()) == {"string"}
    assert sorted(map(tuple, df.collect())) == [("0001", " 12,5"), ("0002", None)]
    assert io.read_delimited(spark, files[0], columns=["amount"]).columns == ["amount"]


def test_files_are_stacked_by_column_name(spark, files):
    df = io.read_many(spark, files, aliases={"RUC_ID": "ruc"})
    got = {(r["archivo"], r["ruc"], r["amount"], r["extra"]) for r in df.collect()}
    assert got == {
        ("cash_2022.txt", "0001", " 12,5", None), ("cash_2022.txt", "0002", None, None),
        ("cash_2023.txt", "0003", "7", None), ("notes_2023.txt", "0001", "-1", "x"),
    }


def test_exports_keep_every_character(spark, tmp_path):
    (tmp_path / "a.txt").write_text('id\tnote\n"01"\t"tab\there, ""quoted"", back\\slash"\n"02"\t" línea 1\nlínea 2 "\n', encoding="utf-8")
    (tmp_path / "b.txt").write_text('note\tid\n"\\"\t"01"\n""\t"03"\n', encoding="utf-8")
    (tmp_path / "empty.txt").write_text("id\n")
    files = {"notes": [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")], "none": [str(tmp_path / "empty.txt")]}
    loaded = exports.load_exports(spark, files, lambda name: str(tmp_path / "stored" / name))
    texts = ['tab\there, "quoted", back\\slash', " línea 1\nlínea 2 ", "\\"]
    assert {(r["id"], r["note"] or "") for r in loaded["notes"].collect()} == {("01", texts[0]), ("02", texts[1]), ("01", texts[2]), ("03", "")}
    got = {tuple(r) for r in exports.export_totals(loaded).collect()}
    assert got == {("notes", "id", 4, 4, 3, 8), ("notes", "note", 4, 3, 3, sum(map(len, texts))), ("none", "id", 0, 0, 0, 0)}


def test_the_file_name_decides_the_kind(spark, files):
    df = io.read_routed(spark, files, {"cash": "payment", "notes": "credit"}, aliases={"RUC_ID": "ruc"})
    assert {(r["kind"], r["n"]) for r in df.groupBy("kind").agg(F.count("*").alias("n")).collect()} == {("payment", 3), ("credit", 1)}


def test_reports_and_json_go_to_new_folders_only(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    report, lines = str(tmp_path / "report"), str(tmp_path / "lines")
    assert io.read_delimited(spark, io.write_report(df, report), sep=",").count() == 2
    assert sorted(map(tuple, io.read_json(spark, io.write_json(df, lines), df.schema).collect())) == [(1, "a"), (2, None)]
    with pytest.raises(Exception, match="(?i)exists"):
        io.write_report(df, report)


def test_approximate_counterparties_stay_near_the_exact_count(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/withholdings.parquet")
    exact = dict(lines.groupBy("informante").agg(F.count_distinct("informado")).collect())
    out = withholding.approx_counterparties(spark, small_dir)
    got = {r["informante"]: r["n_informados_aprox"] for r in out.collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == n if n < 1000 else abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
