"""tyrebook: multi-tenant stock, sales and receivables analytics on Spark.

Every report and job is a plain function from DataFrames to DataFrames, run
over all tenants at once and keyed by ``business_id``.
"""

__version__ = "0.1.0"
