"""starmart: an e-commerce star-schema warehouse built with Spark DataFrames.

Raw marketplace tables (orders, items, payments, reviews, customers, sellers,
geolocation, products, category names) are cleaned into six dimensions and an
item-grain sales fact, published as a warehouse, and summarised by dashboard
and analysis reports. All work is expressed with the DataFrame API so that the
same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions``  column expressions (cleaning, parsing, exact rounding)
* ``operators``  reusable table operators (dense keys, merges, sized joins)
* ``sources``    readers and writers (raw tables, CSV, folders, warehouse, JDBC)
* ``plans``      the dimensions, the fact, reports, checks and refresh jobs
* ``streaming``  Structured Streaming versions of the ingest and fact jobs
"""

__version__ = "0.1.0"
