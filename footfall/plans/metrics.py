"""Registry of standard metrics, computed from warehouse tables without scanning events."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import stack_records
from footfall.operators.reports import (
    acquisition,
    checkout,
    funnel,
    kpis,
    products,
    retention,
)
from footfall.operators.statistics import odds
from footfall.plans.warehouse import Warehouse
from footfall.vocabulary import validate_names

OVERALL_SEGMENT = "All"


class Metric(NamedTuple):
    """An operator and the warehouse tables passed as its leading arguments."""

    operator: Callable[..., DataFrame]
    tables: tuple[str, ...]

    @property
    def parameters(self) -> dict[str, object]:
        """The operator's non-table parameters and their defaults.

        Keyword-only parameters are excluded, as they only affect the query plan.
        """
        params = list(inspect.signature(self.operator).parameters.values())[
            len(self.tables) :
        ]
        return {
            param.name: param.default
            for param in params
            if param.kind != param.KEYWORD_ONLY
        }


def _ranked_funnel(sessions: DataFrame, where: Column | str = "true") -> DataFrame:
    return funnel.funnel_loss_ranking(funnel.funnel_overall(sessions, where))


METRICS = {
    "headline_kpis": Metric(kpis.headline_kpis, ("fct_funnel", "fct_orders")),
    "daily_kpis": Metric(kpis.daily_kpis, ("fct_daily_kpis",)),
    "funnel_overall": Metric(_ranked_funnel, ("fct_funnel",)),
    "funnel_by": Metric(funnel.funnel_by, ("fct_funnel",)),
    "acquisition_quality": Metric(
        acquisition.acquisition_quality, ("dim_users", "fct_funnel")
    ),
    "cohort_matrix": Metric(retention.cohort_matrix, ("fct_cohort_retention",)),
    "repeat_purchase_metrics": Metric(
        retention.repeat_purchase_metrics, ("dim_users",)
    ),
    "product_performance": Metric(
        products.product_performance, ("fct_product_performance",)
    ),
    "category_performance": Metric(
        products.category_performance, ("fct_product_performance",)
    ),
    "checkout_timing": Metric(checkout.checkout_timing, ("fct_funnel",)),
    "session_model_frame": Metric(odds.session_model_frame, ("fct_funnel",)),
}


def query_metric(warehouse: Warehouse, name: str, /, **parameters: object) -> DataFrame:
    """Compute one of ``METRICS``, in its own schema, from the current warehouse tables.

    Raises ``ValueError`` for an unknown metric, parameter, dimension or level, and
    ``MissingTableError`` if the warehouse has not been built.
    """
    validate_names(name, METRICS, "metric")
    metric = METRICS[name]
    for parameter in parameters.keys() - metric.parameters.keys():
        valid_names = ", ".join(metric.parameters) or "none"
        raise ValueError(f"{name} has no parameter {parameter!r}; it has {valid_names}")
    return metric.operator(*map(warehouse.table, metric.tables), **parameters)


def cells(name: str, result: DataFrame, key: str | None = None) -> DataFrame:
    """Unpivot a result's numeric columns to ``metric``, ``row_key``, ``measure`` and ``value``.

    This long format lets the results of different metrics be combined into one scorecard table.
    """
    measures = stack_records(
        {"measure": F.lit(column), "value": F.col(column).cast("double")}
        for column, dtype in result.dtypes
        if dtype in ("bigint", "double")
    )
    row_key = F.col(key) if key else F.lit(OVERALL_SEGMENT)
    return result.select(
        F.lit(name).alias("metric"), row_key.alias("row_key"), measures
    )
