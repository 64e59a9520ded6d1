"""Column names of the inputs and schemas of the stored tables."""

STATUSES = ("ack", "receipt", "acceptance", "claim")

# Invoice export headers, in source order, mapped to snapshot column names.
EXPORT_HEADERS = {
    "tipo_documento": "document_type",
    "numero_documento": "document",
    "fecha_documento": "document_date",
    "vence_documento": "due_date",
    "forma_pago": "payment_form",
    "hora_documento": "document_time",
    "nit_documento": "supplier_id",
    "nombre": "supplier_name",
    "pedido": "order_ref",
    "fecha_pedido": "order_date",
    "ciudad_adquiriente": "buyer_city",
    "cufe": "invoice_uid",
    "estado_acuse_dian": "ack",
    "estado_recibo_dian": "receipt",
    "estado_aceptacion_dian": "acceptance",
    "estado_reclamo_dian": "claim",
    "id": "source_id",
    "bodega": "invoice_warehouse",
}

# Purchase order export headers, in source order.
ORDER_HEADERS = (
    "fecha",
    "numero",
    "nproveedor",
    "valor",
    "nit",
    "sede",
    "basee",
    "baseg",
    "iva",
    "retencion",
    "porrete",
    "fletes",
    "codigo_sucursal",
    "observaciones",
    "vence",
    "estado",
    "bodega",
    "usuario",
    "fecha_sistema",
    "vr_pendiente",
)
ORDER_LOOKUP_HEADERS = {
    "fecha": "order_date",
    "numero": "order_no",
    "nit": "supplier_id",
    "bodega": "warehouse",
}

# Sheet names and header-to-column mappings for the two manually maintained contact sheets.
WAREHOUSE_SHEET = "Hoja1"
WAREHOUSE_HEADERS = {
    "Bodega": "warehouse",
    "nombre": "name",
    "Sucursal": "branch",
    "estado": "state",
    "Email": "email",
}
EXCEPTION_SHEET = "CORREOS_GASTOS"
EXCEPTION_HEADERS = {"NIT": "supplier_id", "Nombre": "name", "Correo": "email"}


def text_schema(*names: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(", ")]


STATUS_FIELDS = text_schema(*STATUSES)

EXPORT_GRID = text_schema(*EXPORT_HEADERS)
ORDER_GRID = text_schema(*ORDER_HEADERS)
WAREHOUSE_GRID = text_schema(*WAREHOUSE_HEADERS)
EXCEPTION_GRID = text_schema(*EXCEPTION_HEADERS)
SNAPSHOT = (
    "document_type string, document string, document_date date, due_date string, "
    "payment_form string, document_time string, supplier_id string, supplier_name string, "
    "order_ref string, order_date string, buyer_city string, invoice_uid string, "
    f"{STATUS_FIELDS}, source_id string, invoice_warehouse string, inserted_at timestamp_ntz"
)
LATE_ROWS = f"{SNAPSHOT}, reason string"
ORDERS = "order_date date, order_no string, supplier_id string, warehouse string"
WAREHOUSES = f"{text_schema(*WAREHOUSE_HEADERS.values())}, inserted_at timestamp_ntz"
EXCEPTION_SUPPLIERS = text_schema(*EXCEPTION_HEADERS.values())
LEDGER = (
    f"document string, order_ref string, email string, {STATUS_FIELDS}, route int, "
    "updated_at timestamp_ntz, closed boolean, receipt_reminders int, decision_reminders int"
)
SETTLEMENTS = "closing bigint, document string"

LOOKUP_REQUESTS = (
    "document string, order_ref string, order_no string, supplier_id string, route int"
)
ROUTED = f"{LOOKUP_REQUESTS}, email string, error_stage string"
ORDER_MATCHES = "document string, order_ref string, order_no string, warehouse string, order_date date"
SUPPLIER_MATCHES = "document string, order_ref string, supplier_id string, warehouse string, order_rows bigint"
WORKLIST = f"document string, email string, order_ref string, route int, warehouse string, {STATUS_FIELDS}"
STEP_COUNTS = "step string, route int, row_count bigint"
QUEUE = f"item_id bigint, {WORKLIST}, queued_at timestamp_ntz"
DELIVERY_LOG = "event_id bigint, item_id bigint, address string, outcome string, logged_at timestamp_ntz"
REMINDER_TRIAL = f"check_id bigint, document string, route int, {STATUS_FIELDS}, action string, checked_at timestamp_ntz"

MESSAGES = text_schema(
    "document", "kind", "recipient", "message_key", "subject", "body"
)
OUTBOX = f"item_id bigint, {MESSAGES}"
ALERTS = f"{LOOKUP_REQUESTS}, recipient string, subject string, body string"
AUDIT = (
    "item_id bigint, document string, order_ref string, route int, warehouse string, "
    "email string, outcome string, deliveries bigint"
)
REPORT = (
    "document string, order_ref string, supplier_id string, supplier_name string, "
    f"document_datetime string, processed_at string, route int, {STATUS_FIELDS}, "
    "receipt_reminders int, decision_reminders int"
)
STATUS_HISTORY = (
    "document string, valid_from date, valid_to date, last_seen date, days_seen bigint, "
    f"{STATUS_FIELDS}, stage string"
)
