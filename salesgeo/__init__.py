"""salesgeo: batch and streaming analytics of purchase-event logs on Spark.

Raw ``;``-separated sales lines are parsed and validated with built-in column
expressions, buyer IPv4 addresses are resolved to countries with a bucketed
range join against a disjoint index built from CIDR network blocks, and the
results feed category, product and country reports, quality diagnostics,
approximate dashboards and streaming jobs.
"""
