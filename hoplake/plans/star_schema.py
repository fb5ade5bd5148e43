"""Star schema: place and type dimensions with stable surrogate keys, and daily count facts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize, workspace
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake
from hoplake.sources.snapshot_table import SnapshotTable


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate key and first-seen date for each combination of ``fields``."""

    name: str
    fields: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def since(self) -> str:
        return f"{self.name}_since"

    def table(self, lake: Lake) -> SnapshotTable:
        fields_ddl = ", ".join(f"{field} STRING" for field in self.fields)
        schema = f"{fields_ddl}, {self.key} BIGINT, {self.since} DATE"
        return lake.snapshot_table(f"gold/dim_{self.name}", schema)

    def extend(self, lake: Lake, records: DataFrame) -> None:
        """Insert new members with surrogate keys above the current maximum. Keys may have gaps."""
        table = self.table(lake)
        existing = table.read()
        next_key = (existing.agg(F.max(self.key)).first()[0] or 0) + 1
        incoming = records.select(*self.fields, F.col("run_date").alias(self.since))
        members = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy(*self.fields)
            .agg(F.max(self.key).alias(self.key), F.min(self.since).alias(self.since))
        )
        surrogate_key = F.monotonically_increasing_id() + next_key
        table.write(members.withColumn(self.key, F.coalesce(self.key, surrogate_key)))


PLACE_DIMENSION = Dimension("place", ("country", "state_province", "city"))
TYPE_DIMENSION = Dimension("type", ("brewery_type",))


def fact_table(lake: Lake) -> DatedTable:
    schema = "run_date DATE, place_key BIGINT, type_key BIGINT, qtd_breweries BIGINT"
    return lake.table("gold/fact_breweries", schema)


def load_star(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the facts for the dates in ``silver``, counting rows with a non-null id.

    Dimensions are written first, so an interrupted load never leaves orphaned facts.
    """
    groups = silver.dropna(subset="id").groupBy(
        "run_date", *PLACE_DIMENSION.fields, *TYPE_DIMENSION.fields
    )
    with workspace(lake.spark):
        facts = counts = materialize(
            groups.agg(F.count("*").alias("qtd_breweries")), "counts"
        )
        for dimension in (PLACE_DIMENSION, TYPE_DIMENSION):
            dimension.extend(lake, counts)
            facts = _join_dimension(
                facts, dimension.table(lake).read(), dimension.fields
            )
        table = fact_table(lake)
        written = table.replace(
            facts.select(
                "run_date", PLACE_DIMENSION.key, TYPE_DIMENSION.key, "qtd_breweries"
            )
        )
    table.withdraw(day for day in collect_run_dates(silver) if day not in written)


def read_star(lake: Lake) -> DataFrame:
    """Read the fact table joined to its dimensions."""
    facts = fact_table(lake).read()
    for dimension in (PLACE_DIMENSION, TYPE_DIMENSION):
        facts = _join_dimension(facts, dimension.table(lake).read(), (dimension.key,))
    attributes = (*PLACE_DIMENSION.fields, *TYPE_DIMENSION.fields)
    keys = (PLACE_DIMENSION.key, TYPE_DIMENSION.key)
    return facts.select(
        "run_date", *attributes, *keys, PLACE_DIMENSION.since, "qtd_breweries"
    )


def _join_dimension(
    facts: DataFrame, dim_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    salted_facts = facts.withColumn("_spread", F.xxhash64(*facts.columns))
    return lookup_join(salted_facts, dim_df, join_keys, spread_by="_spread").drop(
        "_spread"
    )
