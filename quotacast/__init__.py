"""Revenue forecasting and goal allocation on Apache Spark.

A *series* is the monthly revenue of one account and product in one region and business unit;
a *group* is one region and business unit. The library forecasts every series and allocates each
group's annual goal across its series and months.
"""

__version__ = "0.1.0"
