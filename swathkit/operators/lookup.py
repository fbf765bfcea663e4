"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from swathkit.runtime import materialize, get_tuning_value

# Only the most frequent keys are salted. Any key beyond this limit has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_SLOT_BYTES = 8


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes: one slot per number or reference, plus any content."""
    if isinstance(data_type, StringType | BinaryType):
        content_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        content_size = " + ".join(
            _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_size = f"aggregate({expr}, 0L, (total, item) -> total + {_size_estimate_sql('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content_size = _size_estimate_sql(f"map_entries({expr})", ArrayType(entry_type))
    else:
        return f"{_SLOT_BYTES}L"
    return f"{_SLOT_BYTES}L + coalesce({content_size}, 0)"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates the in-memory size of each row of ``df``, in bytes."""
    return F.expr(
        " + ".join(
            _size_estimate_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
    )


def fits_broadcast(df: DataFrame, total_bytes: int | None) -> bool:
    """Return whether ``total_bytes``, the sum of :func:`estimate_row_bytes`, is within the broadcast threshold."""
    return (total_bytes or 0) <= get_tuning_value(df.sparkSession, "broadcastBytes")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that selects its join strategy by size and can be reused across joins.

    Spark's size estimates are unreliable after parsing documents and exploding arrays, so the strategy is chosen here.
    A small table is broadcast, which avoids shuffling the other side. For a large table, the other side's hot keys are
    salted, each in proportion to its row count.
    """

    table: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``table`` and estimate its size to decide whether it can be broadcast."""
        table = materialize(table)
        return cls(
            table,
            list(keys),
            fits_broadcast(
                table, table.agg(F.sum(estimate_row_bytes(table))).first()[0]
            ),
        )

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy with the given columns renamed, including any join keys."""
        keys = [new_names.get(key, key) for key in self.keys]
        return Lookup(self.table.withColumnsRenamed(new_names), keys, self.is_small)

    def join_to(self, df: DataFrame, salt_by: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table.

        ``salt_by`` names the column that is hashed to derive the salt. It should vary among rows with the same join key.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)

        # Nulls compare equal inside a struct, so null join keys are salted like any other hot key.
        key = F.struct(*self.keys).alias("_key")
        n_salts = F.ceil(
            F.count("*") / get_tuning_value(df.sparkSession, "rowsPerSalt")
        ).alias("_salts")
        hot_keys = materialize(
            df.groupBy(key)
            .agg(n_salts)
            .filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )
        salt_count = F.coalesce("_salts", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_salt_count = side_df.select("*", key).join(
                F.broadcast(hot_keys), "_key", "left"
            )
            return with_salt_count.withColumn("_salt", salt).drop("_key", "_salts")

        salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), salt_count))
        replicated_table = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_df.join(
            replicated_table.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")
