"""Input dataset for the shop migration: a directory with one Parquet table per input.

The predefined jobs and the CLI read this layout. Source and destination tables are named ``src_<table>``
and ``dst_<table>``, with ``<schema>.`` before the table name unless the schema is ``public``. The shop
and payments tables are declared here; all other tables are defined only by the catalog.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.operators.frames import with_columns_no_pushdown
from evenkeel.plans.copies import DESTINATION, SOURCE, CopiedTable
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import ForeignKey
from evenkeel.sources.folders import HadoopDirectory
from evenkeel.sources.landing import read_requests
from evenkeel.sources.log_files import LOG_SCHEMA

CUSTOMERS = "public.customers"
ORDERS = "public.orders"
ORDER_ITEMS = "public.order_items"
AUDIT_TRAIL = "public.audit_trail"
PAYMENTS = "public.payments"

# Primary keys of the shop tables, listed parents first. Keys are scoped to a single database.
SHOP_KEYS = {CUSTOMERS: ("id",), ORDERS: ("id",), ORDER_ITEMS: ("order_id", "line_no")}
SHOP_GENERATED = {CUSTOMERS: {"email_length": "char_length(email)"}}

CUSTOMER_REFERRER_FK = ForeignKey(CUSTOMERS, "referrer_id", CUSTOMERS, "set_null")
ORDER_CUSTOMER_FK = ForeignKey(ORDERS, "customer_id", CUSTOMERS, "no_action")
ITEM_ORDER_FK = ForeignKey(ORDER_ITEMS, "order_id", ORDERS, "cascade")

CUSTOMER_COLUMNS = (
    "email",
    "region",
    "status",
    "credit_cents",
    "referrer_id",
    "created_at",
    "email_length",
)
ORDER_COLUMNS = (
    "customer_id",
    "order_number",
    "status",
    "created_at",
    "paid_at",
    "total_cents",
    "shipping_country",
    "note",
)
ORDER_ITEM_COLUMNS = ("product_id", "quantity", "unit_price_cents", "discount_cents")

# The payments table was bulk-copied. Each comparable column maps to its (source, destination) types.
PAYMENTS_DATABASE = "treasury"
PAYMENT_TYPES = {
    "attempt_no": ("int4", "int8"),
    "captured": ("int2", "bool"),
    "fee_rate": ("float4", "float8"),
    "amount": ("numeric", "numeric"),
    "payer_ref": ("uuid", "varchar"),
    "client_ip": ("inet", "text"),
    "details": ("json", "jsonb"),
    "booked_at": ("timestamp", "timestamptz"),
    "value_date": ("date", "date"),
    "cutoff_us": ("time", "time"),
    "tags": ("text[]", "text[]"),
    "receipt": ("bytea", "bytea"),
    "tender": ("pay_kind", "tender_kind"),
    "flag_bits": ("varbit", "text"),
}

FEED_START = datetime(2026, 5, 11, tzinfo=timezone.utc)

# Hourly cutoffs for jobs that process the captured feed incrementally; the last (None) covers the entire feed.
HOURLY_CUTOFFS = (*(FEED_START + timedelta(hours=hour) for hour in range(1, 6)), None)

MAPPINGS_SCHEMA = (
    "mapping_id string, db_name string, starting_cursor string, table_labels array<string>, "
    "stream_state struct<source_database:string,received_watermark:string,reconciled_watermark:string,"
    "stream_status:string>, "
    "table_states array<struct<table_label:string,shadow_name:string,last_success_at:timestamp,"
    "last_success_watermark:string,last_error:string>>"
)
CATALOG_SCHEMA = (
    "db_name string, side string, schema_name string, table_name string, column_name string, ordinal int, "
    "type_name string, type_args string, type_kind string, not_null boolean, collation_name string, "
    "pk_position int, is_unique boolean, generated_as string, ref_schema string, ref_table string, on_delete string"
)

_PREFIXES = {SOURCE: "src", DESTINATION: "dst"}
_SHOP_TABLE_SCHEMAS = {
    "customers": (
        "id bigint, email string, region string, status string, credit_cents bigint, referrer_id bigint, "
        "created_at timestamp, email_length bigint, db_name string"
    ),
    "orders": (
        "id bigint, customer_id bigint, order_number string, status string, created_at timestamp, "
        "paid_at timestamp, total_cents bigint, shipping_country string, note string, db_name string"
    ),
    "order_items": (
        "order_id bigint, line_no bigint, product_id bigint, quantity bigint, unit_price_cents bigint, "
        "discount_cents bigint, db_name string"
    ),
}
_SCHEMAS = {
    "feed_mappings": MAPPINGS_SCHEMA,
    "catalog_columns": CATALOG_SCHEMA,
    "service_logs": LOG_SCHEMA,
    **{
        f"{prefix}_{name}": schema
        for prefix in _PREFIXES.values()
        for name, schema in _SHOP_TABLE_SCHEMAS.items()
    },
}


class Dataset:
    """Reader for the tables in a dataset directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema from its files if none is declared."""
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("feed_requests"))

    def catalog(self) -> DataFrame:
        return self.table("catalog_columns")

    def logs(self) -> DataFrame:
        return self.table("service_logs")

    @cached_property
    def plan(self) -> FeedPlan:
        return FeedPlan(self.table("feed_mappings"), self.catalog())

    def rows(self, side: str, label: str) -> DataFrame:
        """Read a table's source or destination rows across all databases, including the ``db_name`` column."""
        df = self.table(_table_name(side, label))
        # A plain literal would turn every join on db_name into a nested loop join.
        return (
            with_columns_no_pushdown(df, db_name=lit(PAYMENTS_DATABASE))
            if label == PAYMENTS
            else df
        )

    def copied(self, label: str) -> CopiedTable:
        """Return the source and destination of a declared table as a ``CopiedTable``."""
        read_side = partial(self.rows, label=label)
        if label == PAYMENTS:
            return CopiedTable(label, ("payment_id",), read_side, types=PAYMENT_TYPES)
        return CopiedTable(
            label, SHOP_KEYS[label], read_side, generated=SHOP_GENERATED.get(label, {})
        )

    def shop_tables(self) -> list[CopiedTable]:
        return [self.copied(label) for label in SHOP_KEYS]

    def all_tables(self) -> list[CopiedTable]:
        """Return the declared tables, plus each catalog definition of other tables with data files. The rest are empty."""
        files = HadoopDirectory(self.spark, self.folder).names("{src,dst}_*.parquet")
        table_names = (
            file.partition("_")[2].removesuffix(".parquet") for file in files
        )
        tables = [self.copied(label) for label in (*SHOP_KEYS, PAYMENTS)]
        for label in sorted(
            {name if "." in name else f"public.{name}" for name in table_names}
            - {*SHOP_KEYS, PAYMENTS}
        ):
            tables += CopiedTable.from_catalog(
                self.catalog(), label, partial(self.rows, label=label)
            )
        return tables

    def shop(self, side: str) -> dict[str, DataFrame]:
        """Return the source or destination shop tables, keyed by label."""
        return {label: self.rows(side, label) for label in SHOP_KEYS}

    def paths(
        self, side: str, labels: Iterable[str] = tuple(SHOP_KEYS)
    ) -> dict[str, str]:
        """Return the source or destination table paths, keyed by label. Defaults to the shop tables."""
        return {label: self.path(_table_name(side, label)) for label in labels}


def _table_name(side: str, label: str) -> str:
    return f"{_PREFIXES[side]}_{label.removeprefix('public.')}"
