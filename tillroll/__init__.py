"""tillroll: retail point-of-sale analytics on Spark DataFrames.

The package turns raw till data (receipts, sale lines, products, shops and
members) into the figures a retail chain plans with: order value, repeat
purchase rate, sales shares and peaks, product, shop and customer analyses,
trends, seasonality, basket analysis and exportable reports.

Layout:
    sources    declared schemas and readers for the raw tables
    plans      ingest, validation, the sales-line build, member merges and
               incremental loads that write tables
    operators  analyses from the sales lines to a result DataFrame
    functions  shared column expressions (labels, calendar fields, ratios)
    streaming  Structured Streaming versions of the live reports
    jobs       runnable entry points taking (spark, table_root)
"""

__version__ = "0.1.0"
