"""Typed views of the raw sources of a workspace.

These are lazy projections of the raw files: Catalyst pushes the column
selection and filters of each job down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fiscalflow.plans.context import Workspace
from fiscalflow.sources import ingest


def registry(ws: Workspace) -> DataFrame:
    return ingest.ingest_registry(ws.raw("registry"))


def obligations(ws: Workspace) -> DataFrame:
    typed, _ = ingest.ingest_obligations(ws.raw("obligations"))
    return typed


def vat_returns(ws: Workspace) -> DataFrame:
    return ingest.ingest_vat_returns(ws.raw("vat_returns"))


def payments(ws: Workspace) -> DataFrame:
    return ingest.ingest_payments(ws.raw("payments"))


def period_catalogue(ws: Workspace) -> DataFrame:
    return ingest.ingest_period_catalogue(ws.raw("period_catalogue"))


def withholdings(ws: Workspace) -> DataFrame:
    return ingest.ingest_withholdings(ws.raw("withholdings"))


def invoices(ws: Workspace) -> DataFrame:
    return ingest.ingest_invoices(ws.raw("invoices"))


def income_personal(ws: Workspace) -> DataFrame:
    return ingest.ingest_income(ws.raw("income_personal"), ingest.INCOME_PERSONAL_BOXES)


def income_corporate(ws: Workspace) -> DataFrame:
    return ingest.ingest_income(ws.raw("income_corporate"), ingest.INCOME_CORPORATE_BOXES)


def exclusions(ws: Workspace) -> DataFrame:
    return ws.raw("exclusions")


def establishments(ws: Workspace) -> DataFrame:
    return ws.raw("establishments")


def activities(ws: Workspace) -> DataFrame:
    return ws.raw("activities")
