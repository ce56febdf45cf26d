"""Console echo: print a text column from the executors, as a stream's print sink would.

The lines are written by the tasks that hold them (to the executors' standard output),
batch by batch, and the rows pass through unchanged; nothing is gathered on the driver.
Printing can be turned off with the session setting ``spark.tidewatch.echo=off``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors run this module's code; ship it with the pickled functions, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _print_batches(column: str):
    def run(batches):
        for batch in batches:
            lines = batch.column(column).to_pylist()
            if lines:
                sys.stdout.write("\n".join("null" if x is None else x for x in lines) + "\n")
                sys.stdout.flush()
            yield batch

    return run


def echo(df: DataFrame, column: str) -> DataFrame:
    """Pass ``df`` through, printing ``column`` for every row as it goes by."""
    if df.sparkSession.conf.get("spark.tidewatch.echo", "on") == "off":
        return df
    return df.mapInArrow(_print_batches(column), df.schema)
