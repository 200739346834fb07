"""A small table of running counts that each micro-batch updates exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dosemart.storage.warehouse import Warehouse


class RunningTotals:
    """Running counts per group. A group is dropped when all its counts return to zero.

    The table is published together with the last batch ID, which is used to detect replayed batches.
    A stream must therefore update the totals before persisting the rows that it counted.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, group_schema: str, *count_columns: str
    ):
        self._warehouse = warehouse
        self._name = name
        self._group = StructType.fromDDL(group_schema).names
        self._counts = count_columns
        self._schema = ", ".join(
            [group_schema, *(f"{column} bigint" for column in count_columns)]
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply deltas unless this batch was already applied. They have the table's columns and may be negative."""
        metadata = {"batch_id": str(batch_id)}
        if self._warehouse.note(self._name) == metadata:
            return
        totals = (
            self.read()
            .unionByName(deltas)
            .groupBy(*self._group)
            .agg(*(expr(f"sum({column}) AS {column}") for column in self._counts))
            .filter(" OR ".join(f"{column} <> 0" for column in self._counts))
        )
        self._warehouse.publish(self._warehouse.draft(self._name, totals), metadata)

    def read(self) -> DataFrame:
        return self._warehouse.read_or_empty(self._name, self._schema)
