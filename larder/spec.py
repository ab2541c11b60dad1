"""The feature contract: which columns a product carries, in which order, and their valid ranges.

Every operator takes a ``FeatureSpec`` instead of hard-coding column names, so the same code
conforms any table to any ordered list of bounded numeric features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, LongType, StructField, StructType


@dataclass(frozen=True)
class Feature:
    """One numeric feature with a closed valid range ``[low, high]``."""

    name: str
    low: float
    high: float


@dataclass(frozen=True)
class FeatureSpec:
    """An ordered list of features plus the name of the key column."""

    features: tuple[Feature, ...]
    key: str = "id"

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def __len__(self) -> int:
        return len(self.features)

    def position(self, name: str) -> int:
        return self.names.index(name)

    def schema(self) -> StructType:
        """The conformed schema: the key as bigint, then every feature as a nullable double."""
        return StructType(
            [StructField(self.key, LongType(), True)]
            + [StructField(n, DoubleType(), True) for n in self.names]
        )


# The seven nutrients per 100 g that products are described by, in contract order, with their
# closed valid ranges: energy in kJ from 0 to 4000, every mass in grams from 0 to 100.
NUTRIENTS = FeatureSpec(
    (
        Feature("energy_100g", 0.0, 4000.0),
        Feature("proteins_100g", 0.0, 100.0),
        Feature("fat_100g", 0.0, 100.0),
        Feature("carbohydrates_100g", 0.0, 100.0),
        Feature("sugars_100g", 0.0, 100.0),
        Feature("fiber_100g", 0.0, 100.0),
        Feature("salt_100g", 0.0, 100.0),
    )
)
