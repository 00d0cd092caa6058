"""Schemas of the layers and the transaction field list."""

from pyspark.sql import types as T

# Transaction fields as the producer's CSV header names them, with the type
# silver gives each one.  Every value travels as a JSON string.
TRANSACTION_FIELDS = [
    ("User", "int"),
    ("Card", "int"),
    ("Year", "int"),
    ("Month", "int"),
    ("Day", "int"),
    ("Time", "string"),
    ("Amount", "string"),
    ("Use Chip", "string"),
    ("Merchant Name", "string"),
    ("Merchant City", "string"),
    ("Merchant State", "string"),
    ("Zip", "double"),
    ("MCC", "int"),
    ("Errors?", "string"),
    ("Is Fraud?", "string"),
]

# Silver renames five raw fields; `Errors?` keeps its name.
SILVER_RENAMES = {
    "Use Chip": "use_chip",
    "Merchant Name": "merchant_name",
    "Merchant City": "merchant_city",
    "Merchant State": "merchant_state",
    "Is Fraud?": "is_fraud",
}

# Every field read as text first, so quoted and bare numbers both parse.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name, _ in TRANSACTION_FIELDS]
)

# Silver columns in order: the raw fields renamed, Amount replaced by the
# two priced amounts.
SILVER_COLUMNS = [
    SILVER_RENAMES.get(name, name) for name, _ in TRANSACTION_FIELDS if name != "Amount"
] + ["Amount_USD", "Amount_VND"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("hub_partition", T.IntegerType()),
        T.StructField("seq_no", T.LongType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

BRONZE_SCHEMA = T.StructType([T.StructField("transaction_data", T.StringType())])

RATE_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("Card", T.IntegerType()),
        T.StructField("total_fraud_amount", T.DoubleType()),
        T.StructField("total_fraud_cases", T.LongType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("User", T.IntegerType()),
        T.StructField("Card", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Time", T.StringType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("Zip", T.DoubleType()),
        T.StructField("MCC", T.IntegerType()),
        T.StructField("Errors?", T.StringType()),
        T.StructField("is_fraud", T.StringType()),
        T.StructField("Amount_USD", T.DoubleType()),
        T.StructField("Amount_VND", T.DoubleType()),
    ]
)
