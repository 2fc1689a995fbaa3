"""Warehouse tables whose column types follow the data: CSV loads append, and columns widen where needed.

Each load's rows stay as they were written, in a type that keeps their texts. The catalog's table is a view
that turns them into the types that fit all loads so far, so widening a column rewrites no rows, and a
number that becomes text reads as it did in its CSV. The view's properties say where the rows lie; loads
whose columns have the same types share a folder, so the view stays short however many loads there are.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.inference import WHOLE_DOUBLE, as_text, detect_types, read_csv_texts

PROPERTY = "tillroll.loads"
NUMBERS = ("int", "bigint", "double")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def wider(one: str | None, other: str | None) -> str | None:
    """The first type that fits the values of both; None stands for no values yet."""
    if one is None or other is None or one == other:
        return one or other
    return max(one, other, key=NUMBERS.index) if {one, other} <= set(NUMBERS) else "string"


def table_state(spark: SparkSession, table: str) -> dict:
    """The ``types`` of the table's columns and its ``folders``: the stored type of each column in each."""
    if not spark.catalog.tableExists(table):
        return {"types": {}, "folders": {}}
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == PROPERTY:
            return json.loads(row["value"])
    raise ValueError(f"{table} was not made by loads that detect types")


def view_of(state: dict) -> str:
    """SQL for all stored rows with the columns and types of the table."""
    selects = []
    for folder, stored in state["folders"].items():
        columns = []
        for name, kind in state["types"].items():
            own = next((c for c in stored if c.lower() == name.lower()), None)
            value, target = quoted(own) if own else "NULL", kind or "string"
            text = own and target == "string" and stored[own] != "string"
            columns.append(f"{as_text(value, stored[own]) if text else f'cast({value} AS {target})'} AS {quoted(name)}")
        selects.append(f"SELECT {', '.join(columns)} FROM parquet.`{folder}`")
    return " UNION ALL ".join(selects)


def too_large_for_double(spark: SparkSession, state: dict, name: str) -> bool:
    """Whether the table's column of whole numbers has one that a double would change."""
    return not spark.sql(view_of(state)).where(F.abs(F.col(quoted(name)).cast("decimal(20,0)")) > WHOLE_DOUBLE).isEmpty()


def load_csv(spark: SparkSession, path: str, table: str, location: str | None = None) -> DataFrame:
    """Append any CSV with a header to ``table``, which the first load creates; returns the table.

    Columns match by name, whatever the case; new ones go last, and rows without a column have null there.
    A column gets the first type that fits all its values so far: int, bigint, double, boolean, date,
    timestamp_ntz or string. Rows are stored under ``location``,
    by default beside the warehouse's own tables; readers see a load once it is complete.
    """
    texts = read_csv_texts(spark, path)
    found, state = detect_types(texts), table_state(spark, table)
    names = {name.lower(): name for name in state["types"]}
    types = dict(state["types"])
    for column, (kind, _) in found.items():
        name = names.get(column.lower(), column)
        types[name] = merged = wider(types.get(name), kind)
        if merged == "double" and "bigint" in (kind, state["types"].get(name)):
            whole_table = state["types"].get(name) == "bigint" and too_large_for_double(spark, state, name)
            large = kind == "bigint" and not texts.where(F.abs(F.col(quoted(column)).cast("decimal(20,0)")) > WHOLE_DOUBLE).isEmpty()
            types[name] = "string" if whole_table or large else merged
    stored = {column: kind for column, (_, kind) in found.items()}
    base = (location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}_loads").rstrip("/")
    folder = f"{base}/{hashlib.sha1(json.dumps(stored).encode()).hexdigest()[:12]}"
    texts.select(*[F.col(quoted(c)).try_cast(kind).alias(c) for c, kind in stored.items()]).write.mode("append").parquet(folder)
    state = {"types": types, "folders": state["folders"] | {folder: stored}}
    value = json.dumps(state).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{PROPERTY}' = '{value}') AS {view_of(state)}")
    return spark.table(table)
