"""Declared schemas of the claims domain.

Column names keep the upstream spelling (``CONTRAT_ID``,
``INSUDRED_PERIOD_TO``); the loads bind CSV fields to them by position.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Claims as delivered in CSV files: no delivery date, fields by position.
CLAIMS_CSV_DDL = (
    "SOURCE_SYSTEM STRING, CLAIM_ID STRING, CONTRACT_SOURCE_SYSTEM STRING, "
    "CONTRAT_ID BIGINT, CLAIM_TYPE STRING, DATE_OF_LOSS DATE, "
    "AMOUNT DECIMAL(16, 5), CREATION_DATE TIMESTAMP"
)

# Bronze claims: the CSV columns plus the month-end delivery that carried the row.
CLAIMS_DDL = CLAIMS_CSV_DDL + ", DELIVERY_DATE DATE"

CONTRACTS_DDL = (
    "SOURCE_SYSTEM STRING, CONTRACT_ID BIGINT, CONTRACT_TYPE STRING, "
    "INSURED_PERIOD_FROM DATE, INSUDRED_PERIOD_TO DATE, CREATION_DATE TIMESTAMP"
)

# The silver transactions target.
TRANSACTIONS_DDL = (
    "CONTRACT_SOURCE_SYSTEM STRING, CONTRACT_SOURCE_SYSTEM_ID BIGINT, "
    "SOURCE_SYSTEM_ID INT, TRANSACTION_TYPE STRING, TRANSACTION_DIRECTION STRING, "
    "CONFORMED_VALUE DECIMAL(16, 5), BUSINESS_DATE DATE, CREATION_DATE TIMESTAMP, "
    "SYSTEM_TIMESTAMP TIMESTAMP, NSE_ID STRING"
)

# Merge key of the transactions target.
TRANSACTION_KEYS = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "SOURCE_SYSTEM_ID"]

# Merge key of the silver contracts target.
CONTRACT_KEYS = ["SOURCE_SYSTEM", "CONTRACT_ID"]

LANDING_LINES_DDL = "FILE_NAME STRING, LINE_NO INT, FEED STRING, LINE STRING"



def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


MONEY = DecimalType(16, 5)

CLAIMS_CSV_SCHEMA = _fields(
    ("SOURCE_SYSTEM", StringType()),
    ("CLAIM_ID", StringType()),
    ("CONTRACT_SOURCE_SYSTEM", StringType()),
    ("CONTRAT_ID", LongType()),
    ("CLAIM_TYPE", StringType()),
    ("DATE_OF_LOSS", DateType()),
    ("AMOUNT", MONEY),
    ("CREATION_DATE", TimestampType()),
)
CLAIMS_SCHEMA = StructType(CLAIMS_CSV_SCHEMA.fields + [StructField("DELIVERY_DATE", DateType(), True)])
CONTRACTS_SCHEMA = _fields(
    ("SOURCE_SYSTEM", StringType()),
    ("CONTRACT_ID", LongType()),
    ("CONTRACT_TYPE", StringType()),
    ("INSURED_PERIOD_FROM", DateType()),
    ("INSUDRED_PERIOD_TO", DateType()),
    ("CREATION_DATE", TimestampType()),
)
TRANSACTIONS_SCHEMA = _fields(
    ("CONTRACT_SOURCE_SYSTEM", StringType()),
    ("CONTRACT_SOURCE_SYSTEM_ID", LongType()),
    ("SOURCE_SYSTEM_ID", IntegerType()),
    ("TRANSACTION_TYPE", StringType()),
    ("TRANSACTION_DIRECTION", StringType()),
    ("CONFORMED_VALUE", MONEY),
    ("BUSINESS_DATE", DateType()),
    ("CREATION_DATE", TimestampType()),
    ("SYSTEM_TIMESTAMP", TimestampType()),
    ("NSE_ID", StringType()),
)
LANDING_LINES_SCHEMA = _fields(
    ("FILE_NAME", StringType()),
    ("LINE_NO", IntegerType()),
    ("FEED", StringType()),
    ("LINE", StringType()),
)
