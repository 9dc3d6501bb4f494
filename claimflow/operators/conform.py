"""Schema drift: bring batches to a declared schema, and report drift."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.parse import relative_to, run_date_of


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Declared fields in order and type; a missing field becomes a typed
    NULL. Unknown fields are dropped unless ``keep_extra`` (they may carry
    unvetted personal data)."""
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def conform_batches(batches: Iterable[DataFrame], schema: T.StructType) -> DataFrame:
    """Conform each batch, then union them by name."""
    out = None
    for batch in batches:
        batch = conform(batch, schema)
        out = batch if out is None else out.unionByName(batch)
    return out


def field_drift(spark: SparkSession, paths: Sequence[str], declared: Sequence[str], root: str | None = None) -> DataFrame:
    """Per landed JSON file: records, and the fields that appear, that the
    declared schema has but no record carries, and that are not declared.

    Each file's records are parsed as maps, so any field name is seen;
    ``declared`` is the list of expected field names.
    """
    text = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json").text(list(paths), wholetext=True)
        .select(relative_to(F.col("_metadata.file_path"), root).alias("source_file"), F.trim("value").alias("body"))
    )
    records = F.when(
        F.col("body").startswith("["), F.from_json("body", "array<map<string,string>>")
    ).otherwise(F.transform(
        F.filter(F.split("body", r"\r?\n"), lambda line: F.trim(line) != F.lit("")),
        lambda line: F.from_json(line, "map<string,string>"),
    ))
    keys = text.select("source_file", F.explode_outer(records).alias("record")).select(
        "source_file", F.col("record").isNotNull().alias("_is_record"),
        F.explode_outer(F.map_keys("record")).alias("field"))
    expected = F.array(*[F.lit(c) for c in declared])
    per_file = keys.groupBy("source_file").agg(F.array_sort(F.collect_set("field")).alias("fields_present"))
    counts = text.select("source_file", F.size(F.coalesce(records, F.array())).alias("records"))
    return counts.join(per_file, "source_file", "left").select(
        "source_file", run_date_of("source_file").alias("run_date"), F.col("records").cast("bigint"),
        F.coalesce("fields_present", F.array().cast("array<string>")).alias("fields_present"),
        F.array_sort(F.array_except(expected, F.coalesce("fields_present", F.array().cast("array<string>"))))
        .alias("missing_fields"),
        F.array_sort(F.array_except(F.coalesce("fields_present", F.array().cast("array<string>")), expected))
        .alias("new_fields"),
    )
