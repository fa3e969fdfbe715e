"""clickflow: e-commerce clickstream analytics as Spark DataFrame jobs.

Turns a nested web-analytics event export into sessions, funnels, purchases,
products, geography, devices, landing pages and engagement cohorts, with
data-quality checks that flag incomplete records instead of dropping them.
"""

__version__ = "0.1.0"
