"""ticketflow: customer-support ticket processing on Apache Spark.

Tickets arrive as JSON records on a Kafka-compatible topic or as flat file
drops. The library decodes and parses them leniently against a fixed six-field
schema, routes each ticket to a support team and an SLA from rule tables,
checks them against the ticket contract, and reports on them in batch and in
Structured Streaming. Every step is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so the same code serves tables and streams.
"""

__version__ = "0.1.0"
