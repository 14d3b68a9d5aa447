"""Keyed alert stores.

Alerts are insert-only and keyed on ``alert_id``: a message whose id is
already stored is skipped, so replaying a micro-batch adds nothing, and a
message without an id is never stored. Two
stores behave the same way:

* :class:`ParquetAlertFolder` - Parquet files partitioned by alert date,
  read back with merged schemas as optional fields appear.
* :class:`CatalogAlertTable` - a table in the Spark catalog, created on first
  use and widened with ``ALTER TABLE ... ADD COLUMNS`` for new optional
  envelope fields.

Spark's file tables have no primary-key constraint, so the key is enforced
by the writer (an anti-join on ``alert_id`` before every insert) and
recorded as a table property.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.envelope import payload_value
from failsight.functions.times import epoch_date
from failsight.schemas import ALERT_FIELDS, ALERT_TABLE_SCHEMA
from failsight.sources.tables import nothing_stored

_SQL_TYPE = {"string": "STRING", "int32": "INT", "int64": "BIGINT"}


def _new_only(alerts: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    batch = alerts.where(F.col("alert_id").isNotNull()).dropDuplicates(["alert_id"])
    if stored_ids is None:
        return batch
    return batch.join(stored_ids, "alert_id", "left_anti")


class ParquetAlertFolder:
    """Alerts as Parquet under ``folder``, partitioned by ``alert_date``
    (UTC date of ``window_start``, else of the record's arrival)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame | None:
        try:
            return self.spark.read.option("mergeSchema", "true").parquet(self.folder)
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return None

    def insert_new(self, alerts: DataFrame) -> None:
        """Append alerts whose id is not stored yet; ``alerts`` needs the
        alert columns and ``arrival_ts``, and one row per id."""
        current = self.read()
        ids = current.select("alert_id") if current is not None else None
        rows = _new_only(alerts, ids).select(
            *[F.col(f.name).cast(f.dataType) for f in ALERT_TABLE_SCHEMA.fields],
            F.coalesce(epoch_date("window_start"), F.to_date("arrival_ts")).alias("alert_date"))
        rows.hint("rebalance", "alert_date").write.mode("append").partitionBy("alert_date").parquet(self.folder)


class CatalogAlertTable:
    """Alerts in catalog table ``name`` (created if missing)."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, columns: list[tuple[str, str]] | None = None) -> None:
        """Create the table with the base alert columns (``alert_id`` as key)."""
        cols = columns or [(n, t) for n, t, _ in ALERT_FIELDS[:4]]
        ddl = ", ".join(f"`{_escaped(n)}` {_SQL_TYPE[t]}" for n, t in cols)
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING parquet{loc} "
                       f"TBLPROPERTIES ('primary_key' = 'alert_id')")

    def restore(self) -> bool:
        """Put the table back into the catalog from the files at its location; whether there are any."""
        if self.exists():
            return True
        try:
            stored = self.spark.read.option("mergeSchema", "true").parquet(self.location)
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return False
        kinds = {sql.lower(): kind for kind, sql in _SQL_TYPE.items()}
        self.create([(name, kinds[kind]) for name, kind in stored.dtypes])
        return True

    def _current(self) -> DataFrame:
        # Micro-batches write through the stream's own session; refresh so
        # this session sees their files.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def columns(self) -> list[str]:
        return list(self._current().columns)

    def add_columns(self, fields: list[tuple[str, str]]) -> list[str]:
        """Add a nullable column for each ``(field, envelope type)`` not yet in
        the table; returns the names added."""
        have = {c.lower() for c in self.columns()}
        new = [(n, t) for n, t in fields if n.lower() not in have]
        if new:
            ddl = ", ".join(f"`{_escaped(n)}` {_SQL_TYPE[t]}" for n, t in new)
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({ddl})")
        return [n for n, _ in new]

    def insert_new(self, alerts: DataFrame, on_conflict: str = "skip") -> None:
        """Insert alerts whose id is not stored yet. ``alerts`` holds one row
        per id and any subset of the table's columns.

        ``on_conflict="skip"`` (default) ignores ids already stored, which
        makes replays harmless; ``"fail"`` raises instead, as a plain keyed
        insert into a database would.
        """
        current = self._current()
        table_cols = current.columns
        stored = current.select("alert_id")
        if on_conflict == "fail":
            clash = alerts.select("alert_id").join(stored, "alert_id", "left_semi").limit(1).collect()
            if clash:
                raise ValueError(f"alert_id already stored: {clash[0].alert_id}")
        elif on_conflict != "skip":
            raise ValueError("on_conflict must be 'skip' or 'fail'")
        rows = _new_only(alerts, stored)
        schema = dict((f.name, f.dataType) for f in current.schema.fields)
        out = rows.select(*[(F.col(f"`{_escaped(c)}`") if c in rows.columns else F.lit(None)).try_cast(schema[c]).alias(c)
                            for c in table_cols])
        out.write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self._current()

    def set_location(self, folder: str) -> None:
        """Point the table at a folder holding a complete new version."""
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name)


def _escaped(name: str) -> str:
    """``name`` as it stands between backticks in SQL."""
    return name.replace("`", "``")


def declared_fields(decoded: DataFrame) -> list[tuple[str, str]]:
    """Distinct ``(field, type)`` pairs declared by accepted envelopes, in
    first-seen order of the known alert fields, then by name.

    A name counts once, whatever its letter case: the first spelling and type
    in that order hold, and values declared otherwise are stored as null. A
    field that differs from a known one in letter case only is left out.

    A topic carries a handful of schema versions, so this brings at most a
    few rows to the driver.
    """
    pairs = (decoded.where(F.col("accepted")).select(F.explode("declared").alias("f"))
             .select(F.col("f.field").alias("field"), F.col("f.type").alias("type")).distinct().collect())
    known = [n for n, _, _ in ALERT_FIELDS]
    out = sorted({(r.field, r.type) for r in pairs
                  if r.type in _SQL_TYPE and r.field and (r.field in known or r.field.lower() not in known)},
                 key=lambda p: (known.index(p[0]) if p[0] in known else len(known), p[0]))
    once: dict[str, tuple[str, str]] = {}
    for name, kind in out:
        once.setdefault(name.lower(), (name, kind))
    return list(once.values())


def with_declared_columns(decoded: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Accepted alerts with one column per declared field (beyond the known
    ones), read from the decoded payload map."""
    known = {n for n, _, _ in ALERT_FIELDS}
    extra = [payload_value(F.col("payload"), n, t).alias(n) for n, t in fields if n not in known]
    return decoded.select("*", *extra) if extra else decoded
