"""cardflow: a Spark-native card-transaction lakehouse.

Raw broker messages land in an append-only bronze table, are parsed into typed
silver rows priced in VND and routed by their fraud label, and are summarised
into gold reports.  The same column transforms serve batch jobs and
checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"
