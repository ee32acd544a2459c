"""Feed specifications: which table a feed loads, its key, parents and columns.

The catalog and column tables are configuration, a few hundred rows at most,
so the planning code reads them on the driver to build ``select`` lists.
Records never pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("int", "bigint")
TEXT_TYPES = ("varchar", "text")


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str
    max_length: int | None
    is_key: bool
    aliases: tuple[str, ...] = ()

    @property
    def spark_type(self) -> str:
        return {"varchar": "string", "text": "string", "timestamp": "timestamp_ntz"}.get(
            self.data_type, self.data_type)


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    parent_company: bool = False
    other_parents: tuple[str, ...] = ()
    feed_name: str | None = None
    load_order: int | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def of_types(self, *types: str) -> list[str]:
        return [c.name for c in self.columns if c.data_type in types]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)


@dataclass
class FeedSpecs:
    tables: dict[str, TableSpec] = field(default_factory=dict)

    def __getitem__(self, table_name: str) -> TableSpec:
        return self.tables[table_name]

    def __contains__(self, table_name: str) -> bool:
        return table_name in self.tables


def load_specs(catalog: DataFrame, columns: DataFrame) -> FeedSpecs:
    """Read the (small) catalog and column tables into table specs."""
    cols: dict[str, list[Column]] = {}
    rows = (columns.dropDuplicates(["table_name", "position"])
            .orderBy("table_name", "position").collect())
    for r in rows:
        cols.setdefault(r["table_name"], []).append(
            Column(r["column_name"], r["data_type"], r["max_length"], bool(r["is_key"]),
                   tuple(r["aliases"] or ())))
    specs = FeedSpecs()
    for r in catalog.collect():
        specs.tables[r["table_name"]] = TableSpec(
            r["table_name"], tuple(cols.get(r["table_name"], ())), tuple(r["key_columns"] or ()),
            bool(r["parent_company"]), tuple(r["other_parents"] or ()), r["feed_name"],
            r["load_order"])
    return specs


def alias_table(columns: DataFrame) -> DataFrame:
    """(table_name, alias, target_name) for every configured vendor header alias."""
    return (columns.select("table_name", F.explode("aliases").alias("alias"),
                           F.col("column_name").alias("target_name"))
            .distinct())
