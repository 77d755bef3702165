"""Explicit schemas for the raw tables and their source feeds. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)

# The warehouse's three SQL schemas: raw tables, modelled tables and audit tables.
PUBLIC = "public"
STAGES = "stages"
AUDIT = "audit"


def columns(*base_fields: StructField, **extra_columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the nullable ``extra_columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in extra_columns.items()),
        ]
    )


FILE_LINES = columns(
    file_name=STRING, line_no=LONG, arrived_at=TIMESTAMP, line_text=STRING
)

# Sort key that orders ingested lines from oldest to newest.
DELIVERY_ORDER = ("arrived_at", "file_name", "line_no")

# Lineage columns stored with each raw row: arrival time, source file and line, and load number.
LINEAGE = columns(*(FILE_LINES[name] for name in DELIVERY_ORDER), load_no=STRING)


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a warehouse table.

    A table is stored in one folder by default. It has one folder per write if ``appendable``, or
    one per write and date range if ``dated_by`` names a column. ``hidden`` columns are stored with
    the rows and preserved on rewrite, but are read only on request.
    """

    namespace: str
    name: str
    schema: StructType
    appendable: bool = False
    dated_by: str | None = None
    hidden: tuple[StructField, ...] = ()

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Feed:
    """A source file feed and the raw table it is loaded into.

    ``name`` identifies the table in reports, ``stem`` is the name of the landing folder,
    ``key`` is the expected grain, and ``amounts`` lists the quantity and monetary columns.
    The ``optional`` columns are blank in most valid rows.
    """

    name: str
    stem: str
    schema: StructType
    key: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def table(self) -> TableSpec:
        date_column = "fscldt_id" if "fscldt_id" in self.names else None
        layout = {"appendable": True, "dated_by": date_column, "hidden": tuple(LINEAGE)}
        return TableSpec(PUBLIC, f"{self.name}_tbl", self.schema, **layout)

    def audit_table(self, suffix: str, **extra_columns: DataType) -> TableSpec:
        """Return a table spec for this feed's rejected rows, with reasons in ``extra_columns``."""
        return TableSpec(
            AUDIT, f"{self.name}_{suffix}", columns(*self.schema, **extra_columns)
        )


TRANS = Feed(
    name="fact_trans",
    stem="trans",
    schema=columns(
        order_id=STRING,
        line_id=INT,
        type=STRING,
        dt=STRING,
        pos_site_id=STRING,
        sku_id=STRING,
        fscldt_id=STRING,
        price_substate_id=STRING,
        sales_units=STRING,
        sales_dollars=STRING,
        discount_dollars=DOUBLE,
        original_order_id=STRING,
        original_line_id=STRING,
    ),
    key=("order_id", "line_id"),
    amounts=("sales_units", "sales_dollars", "discount_dollars"),
    optional=("original_order_id", "original_line_id"),
)

COSTS = Feed(
    name="fact_avgs",
    stem="avgs",
    schema=columns(
        fscldt_id=STRING,
        sku_id=STRING,
        average_unit_standardcost=STRING,
        average_unit_landedcost=STRING,
    ),
    key=("fscldt_id", "sku_id"),
    amounts=("average_unit_standardcost", "average_unit_landedcost"),
)

PRODUCTS = Feed(
    name="hier_prod",
    stem="hier",
    schema=columns(
        sku_id=STRING,
        sku_label=STRING,
        stylclr_id=STRING,
        stylclr_label=STRING,
        styl_id=STRING,
        styl_label=STRING,
        subcat_id=STRING,
        subcat_label=STRING,
        cat_id=STRING,
        cat_label=STRING,
        dept_id=STRING,
        dept_label=STRING,
        issvc=INT,
        isasmbly=INT,
        isnfs=INT,
    ),
    key=("sku_id",),
)

FACTS = (TRANS, COSTS)
FEEDS = (*FACTS, PRODUCTS)

CALENDAR = columns(
    fscldt_id=STRING,
    cal_date=DATE,
    week_start=DATE,
    fiscal_year=INT,
    fiscal_period=INT,
    fiscal_week=INT,
)

PRICE_PLAN = columns(
    entry_id=LONG,
    styl_id=STRING,
    week_start=DATE,
    price_substate_id=STRING,
    regular_price=STRING,
    selling_price=STRING,
)
