"""feedkeeper: a Spark engine for a customer-record feed.

Publish customer records to a message topic and log every attempt in a ledger;
land the topic as text; cleanse country, date and address into daily curated
folders; and report on feed liveness, delivery counts and customer statistics.
The same DataFrame operators run over tables and over Structured Streaming.
"""

__version__ = "0.1.0"
