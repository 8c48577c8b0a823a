"""Registry of all jobs and reports that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clubmart.plans.access import queries as access
from clubmart.plans.applications import queries as applications
from clubmart.plans.catalog import queries as catalog
from clubmart.plans.fulfilment import queries as fulfilment
from clubmart.plans.images import queries as images
from clubmart.plans.members import queries as members
from clubmart.plans.models import queries as models
from clubmart.plans.sales import queries as sales
from clubmart.plans.warehouse import queries as warehouse
from clubmart.streaming import queries as streaming

_QUERY_MODULES = (
    applications,
    members,
    warehouse,
    catalog,
    fulfilment,
    sales,
    models,
    access,
    images,
    streaming,
)

# Each query takes a SparkSession and the data directory. Some also take optional string arguments.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
