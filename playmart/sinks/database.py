"""A warehouse registered as a Spark catalog database, so analysts can query it with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.filesystem import list_names, make_folder, unique_name
from playmart.operators.rows import union_by_name
from playmart.schemas import Table
from playmart.sinks.changes import Change
from playmart.sinks.warehouse import Warehouse

_VERSIONS = "__versions"


class Database(Warehouse):
    """A warehouse backed by the catalog database ``name``, which is created if missing.

    A new database gets its own directory under ``parent_dir``, or under the catalog's default
    location. Every commit points the catalog tables at the committed files without copying data.
    SQL clients must treat the tables as read-only. An upserted table is exposed as a view of the
    latest row per key in ``<table>__versions``, so an upsert writes only the incoming rows.
    """

    def __init__(
        self, spark: SparkSession, name: str, parent_dir: str | None = None
    ) -> None:
        self.name = name
        create_sql = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}"
        if parent_dir is None:
            spark.sql(create_sql)
        else:
            spark.sql(
                f"{create_sql} LOCATION :folder",
                {"folder": f"{parent_dir}/db-{unique_name()}"},
            )
        details = dict(
            spark.sql(f"DESCRIBE DATABASE {_quote_identifier(name)}").collect()
        )
        super().__init__(spark, details["Location"])

    @classmethod
    def recreate(
        cls, spark: SparkSession, name: str, parent_dir: str | None = None
    ) -> Database:
        """Drop the database and all of its tables, then recreate it empty."""
        spark.sql(f"DROP DATABASE IF EXISTS {_quote_identifier(name)} CASCADE")
        database = cls(spark, name, parent_dir)
        # An in-memory catalog leaves the database directory behind when its session ends.
        database.clear()
        return database

    def create_tables(self, *tables: Table) -> None:
        """Register tables missing from the catalog, leaving existing ones unchanged."""
        self.refresh(*(table for table in tables if not self._is_declared(table.name)))

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog, as SQL users see it."""
        return self.spark.table(self._identifier(name))

    def table_names(self) -> list[str]:
        entries = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        names = (entry.tableName for entry in entries if not entry.isTemporary)
        return [name for name in names if not name.endswith(_VERSIONS)]

    def describe(self) -> DataFrame:
        """Return one row per catalog table and column, including the table's ``row_count``."""
        return union_by_name(
            _describe_table(name, self.table(name)) for name in self.table_names()
        )

    def commit(
        self, *changes: Change, progress: Mapping[str, int] | None = None
    ) -> None:
        super().commit(*changes, progress=progress)
        self.refresh(
            *(table for c in changes for table in (c.table, c.rejects) if table)
        )

    def refresh(self, *tables: Table) -> None:
        """Sync the catalog entries with the latest commit."""
        for table in tables:
            versions_table = table.name + _VERSIONS
            if (
                len(self._layers(table)) > 1
                or table.deleted_if
                or self._is_declared(versions_table)
            ):
                if not self._is_declared(versions_table):
                    self.spark.sql(
                        f"DROP TABLE IF EXISTS {self._identifier(table.name)}"
                    )
                self._point_at_files(versions_table, table)
                self._show_newest(versions_table, table)
            else:
                self._point_at_files(table.name, table)

    def drop(self, *tables: Table) -> None:
        for table in tables:
            name = table.name
            if self._is_declared(name + _VERSIONS):
                self.spark.sql(f"DROP VIEW IF EXISTS {self._identifier(name)}")
                name += _VERSIONS
            self.spark.sql(f"DROP TABLE IF EXISTS {self._identifier(name)}")
        super().drop(*tables)

    def _is_declared(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(name))

    def _point_at_files(self, name: str, table: Table) -> None:
        identifier = self._identifier(name)
        if self._is_declared(name) and self.table(name).dtypes == list(
            table.columns.items()
        ):
            statement = f"ALTER TABLE {identifier} SET LOCATION :folder"
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
            statement = (
                f"CREATE TABLE {identifier} ({table.ddl}) "
                "USING parquet OPTIONS (recursiveFileLookup true) LOCATION :folder"
            )
        self.spark.sql(statement, {"folder": self._location(table)})

    def _show_newest(self, versions_table: str, table: Table) -> None:
        relation = self._identifier(versions_table)
        if len(self._layers(table)) > 1:
            layers = {
                folder.path.split("/")[1]: folder.layer
                for folder in self._folders(table)
            }
            relation = f"({_latest_rows_sql(relation, table, layers)})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._identifier(table.name)} AS "
            f"SELECT * FROM {relation} WHERE NOT ({table.deleted_if or False})"
        )

    def _identifier(self, table_name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table_name)}"

    def _location(self, table: Table) -> str:
        """Return the table's directory, or a glob pattern if it spans several."""
        folders = self.folders(table)
        if not folders:
            folders = [f"{self.root}/empty/{table.name}"]
            make_folder(self.spark, *folders)
        if len(folders) == 1:
            return folders[0]
        parent = folders[0].rpartition("/")[0]
        partitions = [
            f"{parent}/{name}" for name in list_names(self.spark, parent) if "=" in name
        ]
        if partitions == folders:
            return parent
        relative_paths = ",".join(
            folder.removeprefix(f"{self.root}/") for folder in folders
        )
        return f"{self.root}/{{{relative_paths}}}"


def open_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Open the warehouse at a path, or in the catalog if ``target`` is ``db:<database>``."""
    if target.startswith("db:"):
        return Database(spark, target.removeprefix("db:"))
    return Warehouse(spark, target)


def warehouse_exists(spark: SparkSession, target: str) -> bool:
    """Check whether a warehouse exists at ``target`` without creating it.

    Raises ``FileNotFoundError`` if ``target`` names a missing database.
    """
    if not target.startswith("db:"):
        return Warehouse(spark, target).exists()
    name = target.removeprefix("db:")
    # An in-memory catalog does not list databases from earlier sessions, so also check the path.
    default_path = f"{spark.conf.get('spark.sql.warehouse.dir')}/{name.lower()}.db"
    if not (
        spark.catalog.databaseExists(_quote_identifier(name))
        or Warehouse(spark, default_path).exists()
    ):
        raise FileNotFoundError(f"There is no database {name}.")
    return True


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _latest_rows_sql(
    versions_table: str, table: Table, layers: Mapping[str, int]
) -> str:
    """Build a query that selects the row from the highest layer for each key.

    Folders missing from ``layers`` rank highest, so the view stays correct until it is recreated.
    """
    folder_expr = (
        "substring_index(substring_index(_metadata.file_path, '/data/', -1), '/', 1)"
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {layer}" for name, layer in layers.items()
    )
    layer_expr = (
        f"CASE {folder_expr} {when_clauses} ELSE {max(layers.values()) + 1} END"
    )
    key, columns = (
        ", ".join(map(_quote_identifier, names)) for names in (table.key, table.columns)
    )
    select_exprs = (
        _quote_identifier(n) if n in table.key else f"_newest.{_quote_identifier(n)}"
        for n in table.columns
    )
    return (
        f"SELECT {', '.join(select_exprs)} FROM (SELECT {key}, max_by(struct({columns}), {layer_expr}) "
        f"AS _newest FROM {versions_table} GROUP BY {key})"
    )


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    columns = F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        )
    )
    row_count_df = df.agg(F.count("*").alias("row_count"))
    return row_count_df.select(
        F.lit(name).alias("table_name"), F.inline(columns), "row_count"
    )
