"""Declarative description of the warehouse tables.

One specification per table drives schema creation, the integrity checks and
the load order. The normalised model has nine tables, the star model seven.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: str
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def parents(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.references.values()))

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _text(name: str, length: int, nullable: bool = True) -> Column:
    return Column(name, T.StringType(), nullable, length)


_ID = T.LongType()
_MONEY = T.DecimalType(18, 4)
_VERSION = (
    Column("version", T.IntegerType()),
    Column("date_from", T.TimestampType()),
    Column("date_to", T.TimestampType()),
)

# Normalised order model. Text lengths and NOT NULL rules are the declared ones;
# ids and the columns that carry them are BIGINT, money is DECIMAL(18,4).
NORMALISED: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "country",
            (Column("id", _ID, False), _text("name", 45, False), _text("region", 45, False),
             _text("market", 45, False)),
            "id", unique=("name",),
        ),
        Table(
            "customer",
            (Column("id", _ID, False), _text("name", 100, False), _text("segment", 45, False),
             _text("state", 100, False), Column("country_fk", _ID)),
            "id", references={"country_fk": "country"},
        ),
        Table("ship_mode", (Column("id", _ID, False), _text("name", 45, False)), "id", unique=("name",)),
        Table("order_priority", (Column("id", _ID, False), _text("name", 45, False)), "id",
              unique=("name",)),
        Table("category", (Column("id", _ID, False), _text("name", 45, False)), "id", unique=("name",)),
        Table(
            "subcategory",
            (Column("id", _ID, False), _text("name", 45, False), Column("category_fk", _ID)),
            "id", unique=("name",), references={"category_fk": "category"},
        ),
        Table(
            "product",
            (Column("id", _ID, False), _text("product_id", 45, False), _text("name", 255, False),
             Column("subcategory_fk", _ID)),
            "id", unique=("product_id",), references={"subcategory_fk": "subcategory"},
        ),
        Table(
            "order",
            (Column("id", _ID, False), _text("order_id", 45, False), Column("order_date", T.DateType(), False),
             Column("ship_date", T.DateType(), False), Column("year", T.IntegerType(), False),
             Column("customer_fk", _ID), Column("ship_mode_fk", _ID), Column("order_priority_fk", _ID)),
            "id",
            references={"customer_fk": "customer", "ship_mode_fk": "ship_mode",
                        "order_priority_fk": "order_priority"},
        ),
        Table(
            "order_details",
            (Column("id", _ID, False), Column("order_fk", _ID), Column("product_fk", _ID),
             Column("quantity", T.IntegerType(), False), Column("sales", _MONEY, False),
             Column("discount", _MONEY, False), Column("profit", _MONEY, False),
             Column("shipping_cost", _MONEY, False)),
            "id", references={"order_fk": "order", "product_fk": "product"},
        ),
    )
}

# Star model: six dimensions and the sales fact at order-line grain.
STAR: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "dim_date",
            (Column("date_tk", T.IntegerType(), False), Column("date_value", T.DateType(), False),
             Column("day", T.IntegerType(), False), Column("month", T.IntegerType(), False),
             Column("quarter", T.IntegerType(), False), Column("year", T.IntegerType(), False),
             Column("is_holiday", T.IntegerType(), False), Column("day_of_week", T.IntegerType(), False),
             _text("day_name", 10, False), _text("month_name", 10, False)),
            "date_tk",
        ),
        Table(
            "dim_customer",
            (Column("customer_tk", _ID, False), *_VERSION, Column("customer_id", _ID),
             _text("customer_name", 100), _text("segment", 45), _text("state", 100),
             _text("country", 45), _text("region", 45), _text("market", 45)),
            "customer_tk",
        ),
        Table(
            "dim_product",
            (Column("product_tk", _ID, False), *_VERSION, _text("product_id", 45),
             _text("product_name", 255), _text("subcategory", 45), _text("category", 45)),
            "product_tk",
        ),
        Table(
            "dim_ship_mode",
            (Column("ship_mode_tk", _ID, False), *_VERSION, Column("ship_mode_id", _ID),
             _text("ship_mode_name", 45)),
            "ship_mode_tk",
        ),
        Table(
            "dim_order_priority",
            (Column("order_priority_tk", _ID, False), *_VERSION, Column("order_priority_id", _ID),
             _text("order_priority_name", 45)),
            "order_priority_tk",
        ),
        Table("dim_order", (Column("order_tk", _ID, False), _text("order_id", 45, False)), "order_tk"),
        Table(
            "fact_sales",
            (Column("fact_sales_tk", _ID, False), Column("date_tk", T.IntegerType()),
             Column("customer_tk", _ID), Column("product_tk", _ID), Column("ship_mode_tk", _ID),
             Column("order_priority_tk", _ID), Column("order_tk", _ID), Column("ship_date_tk", T.IntegerType()),
             Column("quantity", T.IntegerType(), False), Column("sales", T.FloatType(), False),
             Column("discount", T.FloatType(), False), Column("profit", T.FloatType(), False),
             Column("shipping_cost", T.FloatType(), False)),
            "fact_sales_tk",
            references={"date_tk": "dim_date", "customer_tk": "dim_customer", "product_tk": "dim_product",
                        "ship_mode_tk": "dim_ship_mode", "order_priority_tk": "dim_order_priority",
                        "order_tk": "dim_order", "ship_date_tk": "dim_date"},
        ),
    )
}

MODELS = {"normalised": NORMALISED, "star": STAR}


def load_order(tables: dict[str, Table]) -> list[str]:
    """Table names with every parent before its children."""
    done: list[str] = []

    def visit(name: str) -> None:
        if name in done:
            return
        for parent in tables[name].parents:
            if parent != name:
                visit(parent)
        done.append(name)

    for name in tables:
        visit(name)
    return done
