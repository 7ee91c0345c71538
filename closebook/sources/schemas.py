"""Names and declared schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAYMENTS = "partner_order_payments"
ORDERS = "partner_order_report"
CREDIT_LOGS = "bonus_logs"
CUSTOMERS = "customers"
PROFILES = "profiles"
LOCATIONS = "locations"
DIVISION_RULES = "division_rules"
BUSINESS_UNITS = "business_units"
ORDER_CHANGES = "partner_order_changes"
DUMP_LINES = "payment_dump_lines"

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(14, 2)


class SchemaMismatch(ValueError):
    """Raised when a source table does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    PAYMENTS: _build_schema(
        id=ID,
        partner_order_id=ID,
        created_at=TIME,
        created_by_name=TEXT,
        transaction_type=TEXT,
        method=TEXT,
        amount=MONEY,
        recorded_at=TIME,
    ),
    ORDERS: _build_schema(
        id=ID,
        order_unique_id=ID,
        order_code=TEXT,
        customer_id=ID,
        customer_name=TEXT,
        master_category_id=ID,
        master_category_name=TEXT,
        service_category_id=ID,
        service_category_name=TEXT,
        service_id=TEXT,
        services=TEXT,
        order_media=TEXT,
        order_portal=TEXT,
        order_first_created=TIME,
        created_date=TIME,
        schedule_date=TIME,
        schedule_time=TEXT,
        closed_date=TIME,
        cancelled_date=TIME,
        resource_id=ID,
        resource_name=TEXT,
        sp_id=ID,
        sp_name=TEXT,
        sp_mobile=TEXT,
        location=TEXT,
        promo=TEXT,
        gmv=MONEY,
        gmv_service=MONEY,
        gmv_material=MONEY,
        discount=MONEY,
        discount_platform=MONEY,
        discount_partner=MONEY,
        billed_amount=MONEY,
        revenue=MONEY,
        collection=MONEY,
        due=MONEY,
        collected_sp=MONEY,
        collected_platform=MONEY,
        sp_cost=MONEY,
        sp_cost_service=MONEY,
        sp_cost_additional=MONEY,
        sp_cost_delivery=MONEY,
        service_charge_percentage=DecimalType(7, 2),
        status=TEXT,
        job_status=TEXT,
        payment_status=TEXT,
    ),
    CREDIT_LOGS: _build_schema(
        id=ID,
        user_id=ID,
        amount=MONEY,
        reason=TEXT,
        note=TEXT,
        partner_order_id=ID,
        valid_till=TIME,
        created_by_name=TEXT,
        created_at=TIME,
    ),
    CUSTOMERS: _build_schema(id=ID, profile_id=ID, referrer_id=ID),
    PROFILES: _build_schema(id=ID, name=TEXT, mobile=TEXT, email=TEXT),
    LOCATIONS: _build_schema(id=ID, name=TEXT),
    DIVISION_RULES: _build_schema(
        rule_id=ID,
        division=TEXT,
        master_category_id=ID,
        service_category_id=ID,
        media_equals=TEXT,
        media_contains=TEXT,
        location_id=ID,
    ),
    BUSINESS_UNITS: _build_schema(
        master_category_id=ID, sbu=TEXT, reported=BooleanType()
    ),
    ORDER_CHANGES: _build_schema(
        change_id=ID,
        partner_order_id=ID,
        op=TEXT,
        changed_at=TIME,
        status=TEXT,
        master_category_id=ID,
        closed_date=TIME,
        billed_amount=MONEY,
        revenue=MONEY,
    ),
    DUMP_LINES: _build_schema(line_id=ID, file_name=TEXT, line=TEXT),
}


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type; extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString() if field.name in actual_types else 'missing'},"
        f" expected {field.dataType.simpleString()}"
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
