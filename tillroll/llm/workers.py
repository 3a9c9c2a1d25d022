"""Lets Spark's Python workers run this subpackage without having it installed."""

from __future__ import annotations

import pickle
import sys
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def ship_by_value() -> None:
    """Send functions of this subpackage to the workers as code, not by module name."""
    for name, module in list(sys.modules.items()):
        if name.startswith("tillroll.llm"):
            cloudpickle.register_pickle_by_value(module)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with the code of its class; :func:`shared` opens it.

    Broadcasts name classes by module, which workers without this package cannot import.
    """
    ship_by_value()
    return spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})


def shared(broadcast: Broadcast) -> Any:
    """The object of :func:`share`, unpickled once in each worker process."""
    box = broadcast.value
    if "value" not in box:
        box["value"] = pickle.loads(box.pop("pickled"))
    return box["value"]
