"""stagewise: funnel, data-quality and tamper-evidence analytics for staged processes on Spark.

The library follows job offers from creation to acceptance.  Every job is a
function from DataFrames to a lazy DataFrame, built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.  Only the sinks in ``stagewise.sources`` and
``stagewise.plans`` run actions.
"""

from stagewise.schemas import OFFER_STAGES, TABLE_SCHEMAS

__all__ = ["OFFER_STAGES", "TABLE_SCHEMAS"]
