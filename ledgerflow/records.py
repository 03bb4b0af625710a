"""Record layouts of the four entities, on the wire (camelCase JSON) and in tables (snake_case)."""

from __future__ import annotations

from ledgerflow.functions.codec import INT, MONEY, STRING, TIMESTAMP, RecordSpec

SALE = RecordSpec(
    fields=(
        ("saleId", "sale_id", STRING),
        ("customerId", "customer_id", STRING),
        ("productId", "product_id", STRING),
        ("salespersonId", "salesperson_id", STRING),
        ("quantity", "quantity", INT),
        ("unitPrice", "unit_price", MONEY),
        ("totalAmount", "total_amount", MONEY),
        ("saleDate", "sale_date", TIMESTAMP),
        ("channel", "channel", STRING),
        ("dataSource", "data_source", STRING),
    ),
    required=frozenset({"saleId", "quantity", "totalAmount", "saleDate"}),
)

CUSTOMER = RecordSpec(
    fields=(
        ("customerId", "customer_id", STRING),
        ("name", "name", STRING),
        ("email", "email", STRING),
        ("segment", "segment", STRING),
        ("region", "region", STRING),
        ("createdAt", "created_at", TIMESTAMP),
        ("dataSource", "data_source", STRING),
    )
)

# A customer landing file carries the customer fields without provenance.
CUSTOMER_FILE = RecordSpec(fields=CUSTOMER.fields[:-1])

PRODUCT = RecordSpec(
    fields=(
        ("productId", "product_id", STRING),
        ("name", "name", STRING),
        ("category", "category", STRING),
        ("price", "price", MONEY),
        ("manufacturer", "manufacturer", STRING),
        ("createdAt", "created_at", TIMESTAMP),
        ("dataSource", "data_source", STRING),
    )
)

SALESPERSON = RecordSpec(
    fields=(
        ("salespersonId", "salesperson_id", STRING),
        ("name", "name", STRING),
        ("email", "email", STRING),
        ("city", "city", STRING),
        ("country", "country", STRING),
        ("createdAt", "created_at", TIMESTAMP),
        ("dataSource", "data_source", STRING),
    )
)

# A roster response of the salesperson service carries the fields without provenance.
SALESPERSON_POLL = RecordSpec(fields=SALESPERSON.fields[:-1])

# Provenance tags written by each ingest path.
DATABASE = "DATABASE"
FILE_SYSTEM = "FILE_SYSTEM"
WEB_SERVICE = "WEB_SERVICE"

DIMENSIONS = {"customer": CUSTOMER, "product": PRODUCT, "salesperson": SALESPERSON}
