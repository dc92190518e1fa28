"""Parallel JDBC reads from an external database table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC. `properties` holds the user, the password and any other reader options."""

    url: str = field(repr=False)
    table: str
    split_column: str
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on the integer `split_column`.

        The outer ranges are unbounded and the first also includes nulls, so no row is missed or read twice. The
        bounds query and any later filters are pushed down to the database.
        """
        properties = {"fetchsize": "10000", **self.properties}
        query = f"(SELECT MIN({self.split_column}) AS low, MAX({self.split_column}) AS high FROM {self.table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, query, properties=properties
        ).first()
        return spark.read.jdbc(
            self.url,
            self.table,
            column=self.split_column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.connections,
            properties=properties,
        )
