"""Sales with the customer income that was valid on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starwright.functions.numbers import bin_values
from starwright.operators.asof import as_of
from starwright.plans.schema import INCOME_BAND_EDGES, INCOME_BAND_LABELS
from starwright.plans.staging import LINE_KEY


def versioned_sales(staged: DataFrame, history: DataFrame) -> DataFrame:
    """One row per priced feed line, with the version of ``history`` valid on its date.

    A lookup by document number alone repeats a sale for every income that its
    customer ever declared; here each sale appears once.
    """
    sales = staged.where("price is not null").select(*LINE_KEY, "document_number", staged["date"].alias("sale_date"), "price")
    found = as_of(sales, history, "document_number", "sale_date", "valid_from", "version_no", ["version_no", "annual_income"], LINE_KEY)
    band = bin_values("annual_income", INCOME_BAND_EDGES, INCOME_BAND_LABELS)
    return found.select(*LINE_KEY, "document_number", "sale_date", "version_no", "annual_income", band.alias("income_category"), "price")
