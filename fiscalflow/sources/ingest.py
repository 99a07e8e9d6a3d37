"""Typing of the raw administrative exports.

Each function takes the raw string table and returns typed rows, one per
input row unless it says otherwise. Text columns stay exactly as given (no
trimming): some category literals carry a trailing space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.quality import quarantine
from fiscalflow.functions.expr import (
    flag,
    month_of_period,
    parse_date,
    parse_int,
    parse_long,
    parse_number,
    recode,
)

# Personal identifiers dropped on ingest.
REGISTRY_PERSONAL_COLUMNS = ("razon_social",)

REGISTRY_DATES = ("fecha_inicio_actividades", "fecha_inscripcion", "fecha_suspension_def")

# The numbered VAT return boxes read by the VAT jobs (the suffix is the box number).
VAT_BOXES = (
    "vlb_eaf_tdc_450", "vt_bru_afj_tdc_510", "vlb_eaf_tvar_451", "vlb_eaf_t5_452",
    "vln_eaf_tdc_460", "vt_nta_afj_tdc_520", "vln_eaf_tvar_461", "vln_eaf_t5_462",
    "imp_vln_eaf_tdc_470", "imp_vt_nta_afj_tdc_530", "imp_vln_eaf_tvar_471", "imp_vln_eaf_t5_472",
    "vln_cdc_eaf_tce_680", "vt_nta_afj_cdc_tce_710", "exportaciones_netas_bienes_800",
    "exp_netas_servicios_820", "vln_sdc_eaf_tce_580", "vt_nta_afj_sdc_tce_620",
    "vt_nta_no_objeto_iva_1040", "tot_imp_vnl_mac_iaf_1260",
    "cln_bys_cdc_eaf_tdc_1280", "cln_afj_cdc_tdc_1400", "cln_bys_cdc_eaf_tdc_1281",
    "cln_b_cdc_eaf_t5_1262", "ipr_nta_bie_eaf_tdc_1554", "ipr_nta_bie_tdc_1610",
    "ipr_nta_afj_tdc_1650", "icl_nta_bys_cdc_eaf_tdc_1290", "icl_nta_afj_cdc_tdc_1410",
    "icl_nta_bys_cdc_eaf_tdc_1291", "icl_nta_bi_cdc_eaf_t5_1263", "imp_ipr_nta_bie_eaf_tdc_1556",
    "imp_ipr_nta_bie_tdc_1620", "imp_ipr_nta_afj_tdc_1660", "cln_bos_sdc_eaf_tdc_1550",
    "cln_bys_iaf_tce_1730", "cln_rise_1740", "fap_crt_tdf_2110", "crt_acu_fap_2130",
    "impuesto_causado_2140", "credito_tributario_mac_2150", "saldo_crt_clo_ipr_msi_2220",
    "saldo_crt_rfu_msi_2230", "rfu_mes_actual_2200", "tot_imp_apa_percepcion_2270",
    "tot_iva_retenido_2550", "tot_iva_a_pagar_2560", "total_pagado_2640", "multas_2630",
    "interes_por_mora_2620", "tot_cve_emitidos_252", "tot_cve_anulados_254",
    "tot_cve_recibidos_aen_256",
)

# Boxes introduced in 2024: structurally missing on older returns, so they are
# zero-filled before any sum.
VAT_BOXES_ADDED_2024 = (
    "vlb_eaf_tvar_451", "vln_eaf_tvar_461", "imp_vln_eaf_tvar_471", "cln_bys_cdc_eaf_tdc_1281",
    "icl_nta_bys_cdc_eaf_tdc_1291", "vlb_eaf_t5_452", "vln_eaf_t5_462", "imp_vln_eaf_t5_472",
    "cln_b_cdc_eaf_t5_1262", "icl_nta_bi_cdc_eaf_t5_1263",
)

# Income-tax boxes of the two forms.
INCOME_PERSONAL_BOXES = (
    "tot_act_corriente_410", "total_activo_830", "tot_pasivo_corriente_1030", "total_pasivo_1310",
    "tot_patrimonio_neto_1330", "total_ingresos_1440", "sub_ing_rgr_tyc_srd_3200",
    "total_costos_gastos_2760", "sub_gto_ded_tyc_srd_3210", "utilidad_neta_ejercicio_2800",
    "perdida_ejercicio_2810", "utilidad_gravable_2970", "perdida_2980", "base_imponible_3480",
    "imp_renta_causado_3490", "rfn_qlr_eje_fiscal_3510", "subtotal_imp_apa_3562",
)
INCOME_CORPORATE_BOXES = (
    "total_activo_corriente_470", "total_activo_1080", "tot_pasivos_corrientes_1340",
    "total_pasivos_1620", "total_patrimonio_neto_1780", "total_ingresos_1930",
    "totas_costos_gastos_3380", "utilidad_ejercicio_3420", "perdida_ejercicio_3430",
    "utilidad_gravable_3560", "perdida_3570", "impuesto_renta_causado_3600",
    "ret_fuente_eje_fiscal_3620", "subtotal_imp_apa_3662",
)

PAYMENT_KIND_CREDIT_NOTE = "NC"
PAYMENT_KIND_CASH_OR_OFFSET = "EF_COM"


def ingest_registry(raw: DataFrame) -> DataFrame:
    """Registry rows with typed dates and without personal names."""
    keep = [c for c in raw.columns if c not in REGISTRY_PERSONAL_COLUMNS]
    return raw.select(*keep).withColumns({c: parse_date(c) for c in REGISTRY_DATES if c in keep})


def validate_obligations(raw: DataFrame) -> tuple:
    """Split raw obligations into rows that pass validation and quarantined rows.

    A row fails when its taxpayer number is blank or its fiscal year is not an
    integer.
    """
    ok = (F.coalesce(F.trim(F.col("numero_ruc")), F.lit("")) != "") & parse_int("anio_fiscal").isNotNull()
    return quarantine(raw, ok)


def type_obligations(valid: DataFrame) -> DataFrame:
    """Typed obligation rows."""
    return valid.select(
        "numero_ruc",
        parse_int("anio_fiscal").alias("anio_fiscal"),
        "mes_desde",
        "mes_hasta",
        "codigo_obligacion_tributaria",
        "cumplimiento",
        flag(F.col("tardio") == "SI").alias("tardio_flag"),
        parse_number("tiempo_demora", ",").alias("tiempo_demora"),
        parse_date("fecha_cumplimiento").alias("fecha_cumplimiento"),
        parse_date("fechavencimiento").alias("fechavencimiento"),
    )


def ingest_obligations(raw: DataFrame) -> tuple:
    """(typed, quarantined) obligation rows; repeats are kept."""
    valid, bad = validate_obligations(raw)
    return type_obligations(valid), bad


def ingest_payments(raw: DataFrame) -> DataFrame:
    """Payment lines typed into one table, whatever the amount header of their file."""
    kind = F.when(F.col("archivo").startswith("f05_reca_nc_"), F.lit(PAYMENT_KIND_CREDIT_NOTE)).otherwise(
        F.lit(PAYMENT_KIND_CASH_OR_OFFSET)
    )
    amount_cols = [c for c in ("recaudado", "efectivo") if c in raw.columns]
    amount = F.coalesce(*[F.col(c) for c in amount_cols])
    return raw.select(
        "archivo",
        kind.alias("kind"),
        "numero_identificacion",
        "impuesto_pk",
        parse_long("periodo_pk").alias("periodo_pk"),
        parse_int("anio").alias("anio_recauda"),
        parse_int("mes").alias("mes_recauda"),
        parse_number(amount, ",").alias("amount"),
        "mar_fuente",
    )


def ingest_withholdings(raw: DataFrame) -> DataFrame:
    """Withholding lines with typed amounts and a two-digit month; text kept as given."""
    return raw.select(
        "informante",
        "informado",
        F.col("anio_emision").alias("anio_fiscal"),
        F.lpad(F.trim(F.col("mes_emision")), 2, "0").alias("mes_fiscal"),
        "codigo_retencion",
        "descripcion_concepto",
        "clasificacion",
        "marca_medio_emision",
        parse_number("base_imponible", ".").alias("base_imponible"),
        parse_number("valor_retenido", ".").alias("valor_retenido"),
    )


def ingest_vat_returns(raw: DataFrame) -> DataFrame:
    """VAT returns with typed boxes, months from the period strings and a one-letter amendment mark.

    ``sustitutiva_original`` becomes O for ORIGINAL and S for SUSTITUTIVA
    (other values pass through); ``declaracion_cero`` and ``aplica_remision``
    stay as given.
    """
    boxes = [b for b in VAT_BOXES if b in raw.columns]
    return raw.select(
        "numero_identificacion",
        parse_int("anio_fiscal").alias("anio_fiscal"),
        "mes_fiscal",
        month_of_period("periodo_fiscal_desde").alias("mes_desde"),
        month_of_period("periodo_fiscal_hasta").alias("mes_hasta"),
        parse_date("fecha_recepcion").alias("fecha_recepcion"),
        recode("sustitutiva_original", {"ORIGINAL": "O", "SUSTITUTIVA": "S"}, passthrough=True).alias(
            "sustitutiva_original"
        ),
        "declaracion_cero",
        "aplica_remision",
        *[parse_number(b, ",").alias(b) for b in boxes],
    )


def ingest_period_catalogue(raw: DataFrame) -> DataFrame:
    """The period catalogue with a long key, int year, month text and end date."""
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.col(cols["dpr_periodo_pk"]).cast("bigint").alias("dpr_periodo_pk"),
        F.col(cols["dpr_anio_pk"]).cast("int").alias("dpr_anio_pk"),
        F.col(cols["dpr_mes_pk"]).cast("string").alias("dpr_mes_pk"),
        parse_date(F.col(cols["dpr_fecha_final"]).cast("string")).alias("dpr_fecha_final"),
    )


def ingest_income(raw: DataFrame, boxes) -> DataFrame:
    """Income returns with int year and double boxes (decimal comma)."""
    present = [b for b in boxes if b in raw.columns]
    return raw.select(
        "numero_identificacion",
        parse_int("anio_fiscal").alias("anio_fiscal"),
        *[parse_number(b, ",").alias(b) for b in present],
    )


def ingest_invoices(raw: DataFrame) -> DataFrame:
    """Invoice rows with decimal-point amounts; null amounts become 0."""
    amounts = (
        "sub_total_12", "sub_total_0", "sub_total_no_objeto_iva", "sub_total_exento_iva",
        "valor_retencion_iva", "valor_retencion_renta", "total_subsidio",
    )
    return raw.select(
        "ruc_vendedor",
        "ruc",
        "anio_emision",
        "cod_ope_tipo_documento_adm",
        *[F.coalesce(parse_number(a, "."), F.lit(0.0)).alias(a) for a in amounts],
        F.coalesce(parse_number("numero_comprobantes", "."), F.lit(0.0)).alias("numero_comprobantes"),
    )
