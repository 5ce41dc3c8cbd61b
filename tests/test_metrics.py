"""Test that named metrics are computed using only the stored warehouse tables."""

import shutil

import pytest

from footfall.plans.metrics import query_metric
from footfall.plans.warehouse import Warehouse
from footfall.sources.tables import MissingTableError
from tests.support import Expected, index_by_key


@pytest.fixture(scope="module")
def wanted(messy_shop):
    return Expected(messy_shop)


@pytest.fixture(scope="module")
def without_events(warehouse, tmp_path_factory):
    copy_dir = tmp_path_factory.mktemp("facts") / "warehouse"
    shutil.copytree(
        warehouse.path, copy_dir, ignore=shutil.ignore_patterns("stg_events")
    )
    return Warehouse(warehouse.spark, str(copy_dir))


def test_metric_applies_parameters_and_reflects_table_overwrite(
    spark, warehouse, tmp_path
):
    tmp_warehouse = Warehouse(spark, str(tmp_path))
    products_df = warehouse.table("fct_product_performance")
    for stored_df in (products_df, products_df.where("product_id <> 'p0'")):
        tmp_warehouse.store("fct_product_performance", stored_df)
        actual = index_by_key(
            query_metric(tmp_warehouse, "product_performance", min_views=25),
            "product_id",
        )
        assert (
            actual.keys()
            == index_by_key(
                stored_df.where("sessions_viewed >= 25"), "product_id"
            ).keys()
        )


@pytest.mark.parametrize(
    ("name", "parameters", "message"),
    [
        ("profit", {}, "unknown metric"),
        ("funnel_by", {"dimensions": "user_id"}, "unknown dimension"),
        ("acquisition_quality", {"levels": "campaign"}, "unknown level"),
        ("headline_kpis", {"funnel": 1}, "no parameter 'funnel'"),
    ],
)
def test_unknown_names_are_rejected(warehouse, name, parameters, message):
    with pytest.raises(ValueError, match=message):
        query_metric(warehouse, name, **parameters)


def test_unbuilt_warehouse_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="build the warehouse first"):
        query_metric(Warehouse(spark, str(tmp_path)), "headline_kpis")
