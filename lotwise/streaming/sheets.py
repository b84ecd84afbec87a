"""Streaming import of inventory sheets.

Upload forms and sheet lines land in any order, and nothing marks a sheet as
complete.  What is imported always equals one import of all landed forms in
upload order, each sheet seeing the products that earlier ones created.

A micro-batch touches the sheets whose form or lines it brings.  From the
earliest of them in upload order on, all landed sheets are imported (again)
with the batch import chain, against the catalogue and the products that still
earlier sheets created.  As long as sheets land in upload order, that is each
new sheet once.  Readers keep the newest counts of each sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lotwise.operators.sheet_import import ordinal_ids
from lotwise.plans.sheet_jobs import SheetImport
from lotwise.session import materialize
from lotwise.sources.schemas import TABLES
from lotwise.streaming.common import batch_writer, read_sink

SINKS = ("forms", "lines", "counts", "created")
CREATED = "id long, sku string, name string, category string, sheet_id string, batch int"
COUNTS = "sheet_id string, status string, reason string, products long, skipped_products long, batches long, sales long, batch int"


def _logged(name: str) -> StructType:
    return StructType([*TABLES[name].fields, StructField("batch", IntegerType())])


def import_stream(spark: SparkSession, forms: DataFrame, lines: DataFrame, catalogue: DataFrame, sinks: dict[str, str], checkpoint: str):
    """Import sheets as their forms and lines land, against the products of ``catalogue``."""
    form_columns, line_columns = forms.columns, lines.columns
    order = F.struct(F.coalesce(F.unix_micros("uploaded_at"), F.lit(-1)).alias("at"), "sheet_id")

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        def before(name: str, schema) -> DataFrame:
            return read_sink(spark, sinks[name], schema).where(F.col("batch") < batch_id)

        new = materialize(batch)
        outputs = {"forms": new.where("is_form").select(form_columns), "lines": new.where("not is_form").select(line_columns)}
        landed = before("forms", _logged("sheet_uploads")).select(form_columns).unionByName(outputs["forms"])
        landed = materialize(landed.dropDuplicates(["sheet_id"]).withColumn("order", order))
        first = landed.join(new.select("sheet_id").distinct(), "sheet_id", "left_semi").agg(F.min("order")).first()[0]
        if first is None:
            return outputs
        start = F.struct(F.lit(first.at).cast("long").alias("at"), F.lit(first.sheet_id).alias("sheet_id"))
        again, settled = landed.where(F.col("order") >= start), landed.where(F.col("order") < start)
        newest = before("counts", COUNTS).groupBy("sheet_id").agg(F.max("batch").alias("batch"))
        created = before("created", CREATED).join(newest, ["sheet_id", "batch"], "left_semi").join(settled, "sheet_id", "left_semi")
        blank = {f.name: F.lit(None).cast(f.dataType) for f in catalogue.schema.fields}
        blank |= {c: F.col(c) for c in ("id", "sku", "name", "category")} | {"unit": F.lit("piece"), "is_active": F.lit(True)}
        known = materialize(catalogue.unionByName(created.select(*(value.alias(name) for name, value in blank.items()))))
        texts = before("lines", _logged("sheet_lines")).select(line_columns).unionByName(outputs["lines"])
        done = SheetImport(lines=texts.join(again, "sheet_id", "left_semi"), uploads=again.select(form_columns), catalogue=known)
        high = known.agg(F.max("id")).first()[0] or 0
        made = ordinal_ids(done.resolved.where("matched_by = 'created'"), high)
        return outputs | {"counts": done.counts, "created": made.select(F.col("new_id").alias("id"), "sku", "name", "category", "sheet_id")}

    landing = forms.withColumn("is_form", F.lit(True)).unionByName(lines.withColumn("is_form", F.lit(False)), allowMissingColumns=True)
    return landing.writeStream.foreachBatch(batch_writer(sinks, build)).option("checkpointLocation", checkpoint)


def imported(spark: SparkSession, sinks: dict[str, str]) -> DataFrame:
    """The newest counts of each sheet whose form has landed."""
    rows = read_sink(spark, sinks["counts"], COUNTS)
    columns = [c for c in rows.columns if c not in ("sheet_id", "batch")]
    return rows.groupBy("sheet_id").agg(F.max_by(F.struct(*columns), "batch").alias("newest")).select("sheet_id", "newest.*")
