"""What loading a batch would change in a stored table, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.dedupe import greatest_per_key
from forumlens.schemas import entity, table_name

NEW, CHANGED = "new", "changed"


def change_log(stored: DataFrame, batch: DataFrame, entity_name: str) -> DataFrame:
    """``(entity, sites, id, subkey, change, field, old_value, new_value)`` for one entity.

    A record with a new key gives one row, any other record one row for each column whose value
    the batch changes, null included. Both tables keep the greatest row of a repeated key, and
    batch rows with a null key are left out. Only stored rows that the batch names are compared.
    """
    e = entity(entity_name)
    key, names = list(e.key), e.typed_schema().names
    fields = [c for c in names if c not in key]
    complete = batch.select(*names).dropna(subset=key)
    new = greatest_per_key(complete, key).select(*key, F.struct(*fields).alias("new"))
    named = stored.select(*names).join(complete.select(*key).distinct(), key, "left_semi")
    old = greatest_per_key(named, key).select(*key, F.struct(*fields).alias("old"))
    text = "string"
    differing = F.filter(
        F.array(*[
            F.struct(F.lit(CHANGED).alias("change"), F.lit(c).alias("field"), F.col(f"old.{c}").cast(text).alias("old_value"),
                     F.col(f"new.{c}").cast(text).alias("new_value")) for c in fields
        ]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]),
    )
    nothing = F.lit(None).cast(text)
    added = F.array(F.struct(F.lit(NEW).alias("change"), F.lit("").alias("field"), nothing.alias("old_value"), nothing.alias("new_value")))
    subkey = F.col(key[2]).cast(text) if len(key) > 2 else F.lit("")
    return new.join(old, key, "left").select(
        F.lit(table_name(e.name)).alias("entity"), "sites", "id", subkey.alias("subkey"),
        F.inline(F.when(F.col("old").isNull(), added).otherwise(differing)),
    )
