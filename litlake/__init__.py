"""litlake: a Spark-native lake for child-literacy indicators.

Raw tables land unchanged in Bronze, are conformed into typed Silver tables,
compared with yearly targets resolved across publication vintages, checked by
a severity-based quality gate and queried by named analytical reports. Every
step is a DataFrame plan, so Catalyst and adaptive execution choose the
physical strategy and the same code runs on a laptop or a large cluster.
"""

from litlake.config import LiteracyConfig

__all__ = ["LiteracyConfig"]
