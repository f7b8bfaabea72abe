"""Station flows, rebalancing priorities and demand forecasts for bike sharing, on Spark."""

__version__ = "0.1.0"
