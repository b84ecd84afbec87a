"""lotwise: inventory costing and profitability analytics on Apache Spark.

The library turns the raw records of a stock ledger -- a product catalogue,
foreign-currency purchase lots, sale requests, edits and voids, inventory
spreadsheets and exchange-rate responses -- into a posted ledger and its
reports: landed cost per unit, first-in first-out (FIFO) cost of goods,
stock valuation, shortages and profit per sale, product and period.

Everything is a function from DataFrames to DataFrames, built on the public
DataFrame and Structured Streaming APIs so that Catalyst plans it and the
work spreads over a cluster.

Packages:

* ``lotwise.functions`` -- column expressions (landed cost, strict dates,
  numeric prefixes, SKU bases, margins).
* ``lotwise.sources`` -- fixed table schemas, readers and writers.
* ``lotwise.operators`` -- the operators: validation, FIFO posting,
  inventory, reports, sheet import, exchange rates, change records and
  data-quality checks.
* ``lotwise.plans`` -- runnable jobs, each a function of
  ``(spark, data_dir, ...)`` that reads the ledger tables and returns one
  result DataFrame.
* ``lotwise.streaming`` -- the same work on streams with checkpointed state.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark ships them.

    The few pandas steps (ordered folds) run in Python workers on executors;
    shipping their code by value means executors need only pandas, NumPy
    and PyArrow, not an installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
