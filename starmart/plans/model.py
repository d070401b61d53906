"""Table definitions and loaders for the mart's star schema: three dimensions and five facts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart.catalog import Measure
from starmart.operators.star import build_dimension, build_fact, fact_schema
from starmart.sources.store import Store

_CODE_COLUMNS = {"province": "kode_prov", "district": "kode_kab"}
_PERIOD_COLUMNS = {"day": "date", "month": "month", "year": "year"}


@dataclass(frozen=True)
class Dimension:
    """A dimension table built by mapping staging columns to mart columns and deduplicating."""

    table: str
    mapping: Mapping[str, str]

    def load(self, staged: DataFrame, mart: Store) -> None:
        """Overwrite the dimension's rows, preserving any existing table definition."""
        mart.reload(self.table, build_dimension(staged, self.mapping))


@dataclass(frozen=True)
class Fact:
    """A fact table of totals per area, period and case, at one area level and time grain."""

    table: str
    level: str
    grain: str

    @property
    def area_id(self) -> str:
        """Name of the fact table's area column."""
        return f"{self.level}_id"

    @property
    def area_code(self) -> str:
        """Name of the staging column that holds the area code."""
        return _CODE_COLUMNS[self.level]

    @property
    def period(self) -> str:
        """Name of the fact table's period column."""
        return _PERIOD_COLUMNS[self.grain]

    @property
    def schema(self) -> StructType:
        """The declared schema: id, area, case_id, period and total."""
        return fact_schema(self.area_id, self.period)

    def build(
        self,
        staged: DataFrame,
        catalog: Sequence[Measure],
        date_formats: Sequence[str] = (),
    ) -> DataFrame:
        """Build the fact rows. Raises an error naming the column if ``staged`` lacks a measure."""
        fact = build_fact(
            staged, catalog, self.area_code, "tanggal", self.grain, date_formats
        )
        return fact.toDF(*self.schema.names)

    def load(
        self,
        staged: DataFrame,
        catalog: Sequence[Measure],
        mart: Store,
        date_formats: Sequence[str] = (),
    ) -> None:
        """Recreate only this fact table, with its declared schema and ids starting at 1."""
        mart.recreate(
            self.table, self.build(staged, catalog, date_formats), self.schema, "id"
        )


DIM_PROVINCE = Dimension(
    "dim_province", {"kode_prov": "province_id", "nama_prov": "province_name"}
)
DIM_DISTRICT = Dimension(
    "dim_district",
    {
        "kode_kab": "district_id",
        "kode_prov": "province_id",
        "nama_kab": "district_name",
    },
)
# The third dimension is an unchanged copy of the staged status catalog.
DIM_CASE_TABLE = "dim_case"

PROVINCE_DAILY = Fact("province_daily", "province", "day")
PROVINCE_MONTHLY = Fact("province_monthly", "province", "month")
PROVINCE_YEARLY = Fact("province_yearly", "province", "year")
DISTRICT_MONTHLY = Fact("district_monthly", "district", "month")
DISTRICT_YEARLY = Fact("district_yearly", "district", "year")
# Larger than the staging table, so it is loaded on demand rather than by the nightly refresh.
DISTRICT_DAILY = Fact("district_daily", "district", "day")

AREA_DIMENSIONS = (DIM_PROVINCE, DIM_DISTRICT)
FACTS = (
    PROVINCE_DAILY,
    PROVINCE_MONTHLY,
    PROVINCE_YEARLY,
    DISTRICT_MONTHLY,
    DISTRICT_YEARLY,
)

DIMENSION_TABLES = (DIM_PROVINCE.table, DIM_DISTRICT.table, DIM_CASE_TABLE)
MART_TABLES = (*DIMENSION_TABLES, *(fact.table for fact in FACTS))
