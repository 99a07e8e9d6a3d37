"""The latest-return stream equals the batch answer across restarts and arrival orders."""

from __future__ import annotations

import os

from fiscalflow.sources.ingest import ingest_vat_returns
from fiscalflow.streaming import latest_returns as L

SCHEMA = (
    "numero_identificacion string, anio_fiscal string, mes_fiscal string, periodo_fiscal_desde string, "
    "periodo_fiscal_hasta string, fecha_recepcion string, sustitutiva_original string, declaracion_cero string, "
    "aplica_remision string, impuesto_causado_2140 string"
)

# Made-up returns: an amendment filed later, an amendment on the same day as the
# original, an undated return, an exact repeat, and a half-year period.
ROWS = [
    ("0100000001001", "2024", "03", "202403", "202403", "2024-04-10", "ORIGINAL", "N", "N", "10,5"),
    ("0100000001001", "2024", "03", "202403", "202403", "2024-06-01", "SUSTITUTIVA", "N", "N", "12"),
    ("0100000002001", "2024", "05", "202405", "202405", "2024-06-12", "ORIGINAL", "N", "N", "7"),
    ("0100000002001", "2024", "05", "202405", "202405", "12/06/2024", "SUSTITUTIVA", "N", "N", "8"),
    ("0100000003001", "2023", "12", "202307", "202312", None, "ORIGINAL", "S", "N", "0"),
    ("0100000003001", "2023", "12", "202307", "202312", "2024-01-15 09:00:00", "ORIGINAL", "N", "N", "3"),
    ("0100000004001", "2024", "01", "202401", "202401", "2024-02-10", "ORIGINAL", "N", "N", "1"),
    ("0100000004001", "2024", "01", "202401", "202401", "2024-02-10", "ORIGINAL", "N", "N", "1"),
]


def write_files(spark, folder, rows, first):
    for i, r in enumerate(rows):
        spark.createDataFrame([r], SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{first + i:03d}"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_across_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    # Arrival order differs from file order: later amendments arrive first.
    order = [1, 3, 0, 5, 2, 4, 6, 7]
    write_files(spark, src, [ROWS[i] for i in order[:4]], 0)
    q = L.start_latest_returns(spark, src + "/*", table, ckpt)
    q.awaitTermination()
    write_files(spark, src, [ROWS[i] for i in order[4:]], 4)
    q = L.start_latest_returns(spark, src + "/*", table, ckpt)
    q.awaitTermination()
    got = L.read_latest(spark, table)
    cols = L.output_columns(got.columns)
    batch = L.latest_by_key(ingest_vat_returns(spark.createDataFrame(ROWS, SCHEMA)))
    assert rows_of(got.select(*cols)) == rows_of(batch.select(*cols))
    best = {r["numero_identificacion"]: r for r in got.collect()}
    assert best["0100000001001"]["impuesto_causado_2140"] == 12.0
    assert best["0100000002001"]["sustitutiva_original"] == "S"
    assert best["0100000003001"]["impuesto_causado_2140"] == 3.0
    assert got.count() == 4


def test_waiting_files_share_a_batch_unless_a_number_is_set(spark, tmp_path):
    src = str(tmp_path / "src")
    write_files(spark, src, ROWS, 0)
    found = {}
    for name, files in (("all", None), ("single", 1)):
        L.start_latest_returns(spark, src + "/*", str(tmp_path / name), str(tmp_path / f"{name}-ckpt"), files_per_trigger=files).awaitTermination()
        found[name] = (len([f for f in os.listdir(tmp_path / name) if f.startswith(L.BATCH_COL)]), rows_of(L.read_latest(spark, str(tmp_path / name))))
    assert found["all"][0] == 1 and found["single"][0] == len(ROWS)
    assert found["all"][1] == found["single"][1]
