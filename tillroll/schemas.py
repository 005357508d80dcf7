"""Schemas for the input and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Monetary types use a scale of 4 because a scale of 2 would round a valid price of 0.001 to zero.
PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(24, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Invoice line fields, in export column order.
LINE_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

DIM_DATE = _build_schema(
    date_id=DATE,
    day_of_week=INT,
    day_name=TEXT,
    week_number=INT,
    month_number=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

DIM_PRODUCT = _build_schema(
    product_id=LONG,
    stock_code=TEXT,
    description=TEXT,
    category=TEXT,
    unit_price=PRICE,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
)

DIM_CUSTOMER = _build_schema(
    customer_key=LONG,
    customer_code=TEXT,
    country=TEXT,
    city=TEXT,
    segment=TEXT,
    first_order_date=DATE,
    is_active=BOOLEAN,
    created_at=TIMESTAMP,
)

FACT_SALES = _build_schema(
    sale_id=LONG,
    invoice_no=TEXT,
    date_id=DATE,
    product_id=LONG,
    customer_id=TEXT,
    customer_key=LONG,
    quantity=INT,
    unit_price=PRICE,
    total_amount=AMOUNT,
    is_cancelled=BOOLEAN,
    country=TEXT,
    created_at=TIMESTAMP,
)

RFM_SCORES = _build_schema(
    customer_code=TEXT,
    recency_days=INT,
    frequency=LONG,
    monetary=AMOUNT,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_segment=TEXT,
    analysis_date=DATE,
)

WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
    "rfm_scores": RFM_SCORES,
}

FILE_LEDGER = _build_schema(
    file_name=TEXT,
    digest=TEXT,
    status=TEXT,
    duplicate_of=TEXT,
    n_lines=LONG,
    net_amount=AMOUNT,
    run_date=DATE,
)

SAVED_SELECTIONS = _build_schema(
    selection_id=LONG,
    date_from=DATE,
    date_to=DATE,
    days=ArrayType(DATE),
    is_holiday=BOOLEAN,
    **dict.fromkeys(
        ("stock_codes", "categories", "customer_ids", "segments", "countries"),
        ArrayType(TEXT),
    ),
)

INVOICE_FEED = _build_schema(
    line_id=LONG,
    invoice_no=TEXT,
    stock_code=TEXT,
    quantity=INT,
    invoice_date=TIMESTAMP,
    unit_price=PRICE,
    customer_id=TEXT,
    country=TEXT,
    sent_at=TIMESTAMP,
)

# Tables in the input data directory. The input fact table omits the two columns derived when it is conformed.
INPUT_TABLES = {
    "fact_sales": StructType(
        [
            field
            for field in FACT_SALES
            if field.name not in ("customer_key", "total_amount")
        ]
    ),
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "raw_invoice_lines": _build_schema(
        row_id=LONG, **{name.replace("_", ""): TEXT for name in LINE_FIELDS}
    ),
    "invoice_files": _build_schema(
        file_id=LONG, file_name=TEXT, arrived_at=TIMESTAMP, content=BinaryType()
    ),
    "invoice_feed": INVOICE_FEED,
    "calendar_entries": _build_schema(date_id=DATE, is_holiday=BOOLEAN),
    "category_rules": _build_schema(
        rule_id=LONG, priority=INT, keyword=TEXT, category=TEXT
    ),
    "saved_selections": SAVED_SELECTIONS,
}
