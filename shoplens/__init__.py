"""Product-event analytics on Spark.

Decodes and validates a keyed product-event log, computes windowed product
statistics joined to a changing metadata changelog, enriches a product catalog
with prices and warehouse stock, and adds session, purchase, trend and
data-quality analyses. Every operator is a DataFrame -> DataFrame function that
Catalyst plans; the same operators back the batch jobs in ``shoplens.plans``
and the Structured Streaming jobs in ``shoplens.streaming``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
