"""Warehouse state: the four star tables, read and written as typed parquet.

A state is immutable.  Each accepted load writes a complete new state to a
new folder and later runs read from it, so a table is never overwritten while
a plan reads it, and a failed or refused run leaves the previous state intact.
The fact table carries one lineage column, ``loaded_run`` (0 for rows that
were stored before the first run), next to the seven warehouse columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.runtime import new_scratch_path, side_by_side, written
from starload.schema import DIM_CLIENTS, DIM_PAYMENT, DIM_PRODUCTS, FACT_ORDERS, WAREHOUSE_TABLES


@dataclass(frozen=True)
class Warehouse:
    clients: DataFrame
    products: DataFrame
    payments: DataFrame
    facts: DataFrame | None  # fact_orders columns + loaded_run

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_clients": self.clients,
            "dim_products": self.products,
            "dim_payment": self.payments,
            "fact_orders": self.facts,
        }

    def fact_orders(self) -> DataFrame:
        return self.facts.select(*FACT_ORDERS.fieldNames())


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast a frame to the declared columns and types of a warehouse table."""
    schema = WAREHOUSE_TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_lineage(facts: DataFrame, run: int) -> DataFrame:
    return typed(facts, "fact_orders").withColumn("loaded_run", F.lit(run).cast("int"))


def empty_warehouse(spark: SparkSession) -> Warehouse:
    facts_schema = T.StructType(FACT_ORDERS.fields + [T.StructField("loaded_run", T.IntegerType())])
    return Warehouse(
        spark.createDataFrame([], DIM_CLIENTS),
        spark.createDataFrame([], DIM_PRODUCTS),
        spark.createDataFrame([], DIM_PAYMENT),
        spark.createDataFrame([], facts_schema),
    )


def read_stored(spark: SparkSession, folder: str) -> Warehouse:
    """The stored star in ``folder`` (``dim_clients.parquet`` and so on)."""
    def rd(name):
        return typed(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)

    return Warehouse(
        rd("dim_clients"), rd("dim_products"), rd("dim_payment"),
        rd("fact_orders").withColumn("loaded_run", F.lit(0).cast("int")),
    )


def write_warehouse(state: Warehouse, folder: str | None = None) -> Warehouse:
    """Write all four tables of ``state`` to a new folder and return them re-read.

    The caller validates the whole load before calling this, so either all
    four tables of a run are written or none is.
    """
    spark = state.clients.sparkSession
    folder = folder or new_scratch_path(spark, "warehouse")
    out = side_by_side(spark, {name: partial(written, df, f"{folder}/{name}", name)
                               for name, df in state.tables().items() if df is not None})
    return Warehouse(out["dim_clients"], out["dim_products"], out["dim_payment"], out.get("fact_orders"))


def star_rows(state: Warehouse) -> DataFrame:
    """Every fact with the attributes that its keys name, null where a dimension lacks the key."""
    return (state.facts.join(state.clients.select("client_key", "client_name", "delivery_address"), "client_key", "left")
            .join(state.products, "product_key", "left").join(state.payments.drop("currency"), "payment_key", "left"))
