"""varejo: a Spark-native retail sales warehouse.

Reads the transactional sales tables (sale headers and lines, products,
categories, customers, sellers, suppliers and a state-to-region lookup),
builds a star schema with dense surrogate keys, and reports revenue,
best sellers, commissions and customer/supplier counts per year, quarter
and month.  Every job is expressed with the DataFrame API so Catalyst and
adaptive execution choose the physical plan.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
