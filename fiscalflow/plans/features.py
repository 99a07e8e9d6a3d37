"""The clustering feature specification.

Eighty candidate features come from the seven source profiles. Twelve are
set aside after the correlation screening (they duplicate a kept feature or
carry little information), leaving the 68 that form the clustering matrix.
Skewed amounts and counts are log-transformed; income-tax features are
imputed with their median (unknown), every other feature with 0 (no
activity). The spec is a frozen value passed to the jobs, not global state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Candidate features per source, in profile order.
VAT_FEATURES = (
    "tot_v_grav_nta", "tot_v_grav_brt", "tot_imp_v_grav", "tot_v_tc_cdc", "tot_v_tc_sdc",
    "tot_c_grav_cdc_nta", "tot_imp_c_cdc", "tot_c_tc_iaf", "tot_crt_aplicable", "tot_iva_causado",
    "tot_iva_pagado", "tot_iva_total_pagar", "tot_ret_recibidas", "tot_multas_int", "tot_cve_emitidos",
    "tot_cve_anulados", "tot_cve_recibidos", "med_saldo_crt_acum", "med_v_grav_nta", "med_factor_prop",
    "ratio_imp_vtas_vtas", "ratio_crt_imp_cmp", "ratio_nc_ventas", "ratio_anul_emit", "ratio_pago_causado",
    "ratio_saldo_iva_vtas", "cv_v_grav_nta", "cv_c_grav_cdc_nta", "cv_iva_pagado", "cv_ret_recibidas",
    "n_anos_con_vtas", "n_anos_con_exp_tc_cdc", "n_anos_con_compras", "n_anos_con_retenedor",
    "n_anos_con_iva_pagado", "n_meses_cubiertos", "pct_decl_cero", "pct_decl_sustitutiva",
    "pct_decl_con_mora", "pct_decl_anul_alta", "pct_decl_nc_alta", "pct_decl_saldo_pos",
)
INCOME_FEATURES = (
    "I_ingresos_avg", "margen_operativo_avg", "costos_ingresos_avg", "carga_efectiva_ir_avg",
    "gap_ret_ir_avg", "prop_anios_perdida",
)
REGISTRY_FEATURES = (
    "antig_actividad", "n_establ_total", "tasa_cierre_establ", "n_cierres_24m", "n_aperturas_24m",
    "n_provincias", "n_actividades_unicas_ruc", "n_secciones_ciiu",
)
INVOICING_FEATURES = (
    "prop_gravado_fe", "ratio_nc_fe", "prop_ventas_cf_fe", "hhi_clientes_fe", "prop_compras_grav_fe",
    "ratio_nc_recibidas_fe", "hhi_proveedores_fe",
)
PAYMENT_FEATURES = (
    "reca_total_f05", "prop_efectivo_f05", "prop_compensa_f05", "prop_pagos_tardios_f05",
    "rezago_medio_f05", "cv_reca_mensual_f05", "hhi_reca_f05",
)
COMPLIANCE_FEATURES = (
    "tasa_omision", "tasa_tardio", "promedio_dias_demora", "p90_dias_demora", "tasa_omision_reciente",
    "tasa_tardio_reciente",
)
WITHHOLDING_FEATURES = ("tasa_efe_iva_agr", "hhi_iva_agr", "tasa_efe_iva_ard", "hhi_iva_ard")

CANDIDATES = (
    VAT_FEATURES + INCOME_FEATURES + REGISTRY_FEATURES + INVOICING_FEATURES + PAYMENT_FEATURES
    + COMPLIANCE_FEATURES + WITHHOLDING_FEATURES
)

# Candidates set aside after the correlation screening.
DROPPED = (
    "tot_v_grav_brt", "tot_imp_v_grav", "tot_imp_c_cdc", "ratio_anul_emit", "ratio_saldo_iva_vtas",
    "n_anos_con_exp_tc_cdc", "costos_ingresos_avg", "n_secciones_ciiu", "prop_pagos_tardios_f05",
    "p90_dias_demora", "tasa_omision_reciente", "tasa_tardio_reciente",
)

# Kept features that are log-transformed: heavy-tailed amounts, counts and ages.
LOGGED = (
    "tot_v_grav_nta", "tot_v_tc_cdc", "tot_v_tc_sdc", "tot_c_grav_cdc_nta", "tot_c_tc_iaf",
    "tot_crt_aplicable", "tot_iva_causado", "tot_iva_pagado", "tot_iva_total_pagar", "tot_ret_recibidas",
    "tot_multas_int", "tot_cve_emitidos", "tot_cve_anulados", "tot_cve_recibidos", "med_saldo_crt_acum",
    "med_v_grav_nta", "ratio_pago_causado", "I_ingresos_avg", "carga_efectiva_ir_avg", "antig_actividad",
    "n_establ_total", "tasa_cierre_establ", "n_cierres_24m", "n_aperturas_24m", "n_provincias",
    "n_actividades_unicas_ruc", "reca_total_f05", "rezago_medio_f05",
)

# Upper caps fitted on the data at a quantile (linear interpolation).
FITTED_CAPS = {
    "ratio_nc_fe": 0.995,
    "ratio_nc_recibidas_fe": 0.995,
    "ratio_pago_causado": 0.99,
    "ratio_anul_emit": 0.99,
    "ratio_saldo_iva_vtas": 0.99,
}


# Marks (0/1) of the integrated table, in the order of its sources.
FLAGS = (
    "sector_riesgo", "sin_actividad", "flag_multilocal", "flag_interregional", "flag_multiactividad",
    "flag_rimpe", "flag_especial", "flag_obligado_contab", "flag_artesano", "flag_gran_contrib",
    "flag_persona_natural", "flag_sociedad", "flag_sector_privado", "flag_popular_solidario",
    "flag_bajo_supercia", "flag_sin_fines_lucro", "flag_suspendido_def", "tiene_ruc",
    "flg_exportador", "flg_agente_retenedor", "flg_compras_rimpe", "tiene_iva",
    "flag_patrimonio_neg_alguno", "outlier_costos", "obligado", "flag_irc_saldo_pagar",
    "flag_obligado_sin_balance", "tiene_renta", "semestral", "tiene_cumplimiento",
    "flag_usa_compensa_f05", "flag_usa_nc_f05", "flag_sin_recaudacion_f05", "tiene_recaudacion",
    "es_agente", "es_retenido", "tiene_retenciones", "flg_emisor_fe", "flg_cliente_ruc_fe", "tiene_fe",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Which features enter the matrix and how each is prepared."""

    candidates: tuple = CANDIDATES
    dropped: tuple = DROPPED
    flags: tuple = FLAGS
    logged: tuple = LOGGED
    median_imputed: tuple = INCOME_FEATURES
    caps: dict = field(default_factory=lambda: dict(FITTED_CAPS))

    @property
    def selected(self) -> tuple:
        return tuple(c for c in self.candidates if c not in self.dropped)

    def manifest(self) -> dict:
        """The spec as plain data, for the JSON feature manifest."""
        return {
            "candidates": list(self.candidates),
            "dropped": list(self.dropped),
            "selected": list(self.selected),
            "logged": [c for c in self.logged if c in self.selected],
            "median_imputed": [c for c in self.median_imputed if c in self.selected],
            "caps": dict(self.caps),
        }


DEFAULT_SPEC = FeatureSpec()

# Features that are missing for one common cause, such as a member who never withheld VAT; each group is filled in one way.
MISSING_TOGETHER = {
    "retenedor": ("tasa_efe_iva_agr", "hhi_iva_agr"),
    "retenido": ("tasa_efe_iva_ard", "hhi_iva_ard"),
    "pagos": ("cv_reca_mensual_f05", "rezago_medio_f05", "hhi_reca_f05", "prop_efectivo_f05", "prop_compensa_f05", "prop_pagos_tardios_f05"),
    "iva": (
        "ratio_anul_emit", "ratio_pago_causado", "ratio_saldo_iva_vtas", "ratio_imp_vtas_vtas", "ratio_nc_ventas", "ratio_crt_imp_cmp",
        "cv_v_grav_nta", "cv_c_grav_cdc_nta", "cv_iva_pagado", "cv_ret_recibidas",
    ),
    "renta": ("I_ingresos_avg", "margen_operativo_avg", "costos_ingresos_avg", "carga_efectiva_ir_avg", "gap_ret_ir_avg", "prop_anios_perdida"),
    "demora": ("promedio_dias_demora", "p90_dias_demora", "tasa_omision_reciente", "tasa_tardio_reciente"),
    "fe": (
        "prop_gravado_fe", "ratio_nc_fe", "prop_ventas_cf_fe", "hhi_clientes_fe", "prop_compras_grav_fe", "ratio_nc_recibidas_fe",
        "hhi_proveedores_fe",
    ),
    "registro": ("antig_actividad",),
}
