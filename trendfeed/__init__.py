"""trendfeed: a Spark-native engine for trending-video chart feeds.

Saved chart responses are unnested into one-item topic messages, messages are parsed
into a typed table of observations (batch or Structured Streaming), and the table
answers the dashboard's questions and a set of chart, topic and table analytics.
Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function built
from Spark's own expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
