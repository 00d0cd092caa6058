"""DuckDB SQL that states what the batch reports return.

The reports are Spark jobs; these statements are an independent account of
their results over the same tables (registered as views under their table
names), used by the test suite.  ``SILVER_CTE`` renders the silver parse:
case-sensitive keys, quoted or bare numbers, Spark's integer and decimal
text rules, and the transaction time rules.
"""

# Text that Spark reads as an integer or as a plain decimal number (after
# trimming white space and control characters).
_INT_RE = r"'^[+-]?[0-9]+$'"
_NUM_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field(name: str) -> str:
    return f"""json_extract_string(obj, '$."{name}"')"""


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00- ]+|[\\x00- ]+$', '', 'g')"


def _int(name: str) -> str:
    s = _strip(_field(name))
    return f"CASE WHEN regexp_matches({s}, {_INT_RE}) THEN TRY_CAST({s} AS INTEGER) END"


def _num(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_matches({s}, {_NUM_RE}) THEN TRY_CAST({s} AS DOUBLE) END"


SILVER_CTE = f"""
parsed AS (
  SELECT t, is_object, CASE WHEN is_object THEN t END AS obj
  FROM (
    SELECT t, coalesce(json_valid(t), false)
              AND coalesce(json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT', false) AS is_object
    FROM (SELECT transaction_data AS t FROM bronze_txn)
  )
),
typed AS (
  SELECT is_object, obj,
    {_int('User')} AS "User",
    {_int('Card')} AS "Card",
    {_int('Year')} AS "Year",
    {_int('Month')} AS "Month",
    {_int('Day')} AS "Day",
    {_field('Time')} AS "Time",
    {_field('Use Chip')} AS use_chip,
    {_field('Merchant Name')} AS merchant_name,
    {_field('Merchant City')} AS merchant_city,
    {_field('Merchant State')} AS merchant_state,
    {_num(_field('Zip'))} AS "Zip",
    {_int('MCC')} AS "MCC",
    {_field('Errors?')} AS "Errors?",
    {_field('Is Fraud?')} AS is_fraud,
    {_num("replace(" + _field('Amount') + ", '$', '')")} AS "Amount_USD"
  FROM parsed
),
silver AS (
  SELECT *,
    CASE WHEN regexp_matches("Time", '^[0-9]{{1,2}}:[0-9]{{1,2}}$')
              AND CAST(split_part("Time", ':', 1) AS INTEGER) BETWEEN 0 AND 23
              AND CAST(split_part("Time", ':', 2) AS INTEGER) BETWEEN 0 AND 59
              AND "Year" BETWEEN 1 AND 9999
         THEN TRY_CAST(printf('%04d-%02d-%02d', "Year", "Month", "Day") AS DATE)
              + to_hours(CAST(split_part("Time", ':', 1) AS INTEGER))
              + to_minutes(CAST(split_part("Time", ':', 2) AS INTEGER))
    END AS event_time
  FROM typed
)
"""


def money_sum(expr: str) -> str:
    """DuckDB form of the order-independent money total."""
    return f"CAST(SUM(TRY_CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def with_silver(select: str) -> str:
    return f"WITH {SILVER_CTE} {select}"
