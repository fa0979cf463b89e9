"""ledgerline: sales order-line analytics on Spark.

The package loads messy sales files into one ten-column fact table of
order lines and answers the questions a sales dashboard asks of it:
headline KPIs, time trends, rollups by category, country, product and
payment method, customer lifetime value, segments, retention, RFM loyalty
and a month-ahead forecast, with search, paging and report exports.

Every operator is a plain function from DataFrames to DataFrames, so
Catalyst plans the work and it scales with the cluster.
"""

from ledgerline.operators.slicing import SalesFilter, slice_sales
from ledgerline.schema import SALES_COLUMNS, SALES_SCHEMA
from ledgerline.sources.tables import read_order_lines

__all__ = ["SALES_COLUMNS", "SALES_SCHEMA", "SalesFilter", "read_order_lines", "slice_sales"]
