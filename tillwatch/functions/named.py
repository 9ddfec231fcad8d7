"""Named, typed SQL UDFs. Spark inlines them into the query plan, so calls add no overhead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function

from tillwatch.functions import ColumnOrName


@dataclass(frozen=True)
class SqlFunction:
    """A scalar function, or a table function if `returns` is `table(...)` and `body` is a query."""

    name: str
    parameters: str
    returns: str
    body: str

    def define(self, spark: SparkSession, **tables: DataFrame) -> None:
        """Create or replace the temporary function in this session.

        Each DataFrame in `tables` is registered as a temp view and substituted for the matching
        `{placeholder}` in the body.
        """
        body = self.body
        for placeholder, df in tables.items():
            view_name = f"{self.name}_{placeholder}"
            df.createOrReplaceTempView(view_name)
            body = body.replace(f"{{{placeholder}}}", view_name)
        spark.sql(
            f"create or replace temporary function {self.name}({self.parameters})"
            f" returns {self.returns} return {body}"
        )

    def drop(self, spark: SparkSession) -> None:
        """Drop the temporary function from this session if it exists."""
        spark.sql(f"drop temporary function if exists {self.name}")

    def __call__(self, *args: ColumnOrName) -> Column:
        """Call a registered scalar function from the DataFrame API."""
        return call_function(self.name, *args)
