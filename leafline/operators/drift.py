"""How far the risk fields have moved since a baseline day.

The population stability index compares the shares of a field's values in the
tenths of its baseline. A model whose inputs have moved needs refitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.operators.packs import RISK_UNPACKED_SQL, risk_unpacked
from leafline.workspace import fresh_dir

TENTHS = 10


def tenth_cuts(values: DataFrame) -> dict[str, list[float]]:
    """For each ``field``, the distinct values that end the first nine tenths of its sorted rows (``field, value``).

    Value counts are range-partitioned and summed per partition, so no task ever
    sorts a whole field. At most nine values a field reach the driver.
    """
    spark = values.sparkSession
    path = fresh_dir(spark, "value-counts")
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange("field", "value").select("*", F.spark_partition_id().alias("part")).write.parquet(path)
    ranged = spark.read.schema("field string, value double, n bigint, part int").parquet(path)
    # One row per field and partition.
    parts = ranged.groupBy("field", "part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("field").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(Window.partitionBy("field"))
    offsets = parts.select("field", "part", F.coalesce(earlier, F.lit(0)).alias("before"), total.alias("total"))
    inside = F.sum("n").over(Window.partitionBy("field", "part").orderBy("value"))
    placed = ranged.withColumn("inside", inside).join(offsets, ["field", "part"]).withColumn("last", F.col("before") + F.col("inside"))
    wanted = [F.floor((F.col("total") * k + TENTHS - 1) / TENTHS) for k in range(1, TENTHS)]
    holds = F.lit(False)
    for position in wanted:
        holds = holds | ((position > F.col("last") - F.col("n")) & (position <= F.col("last")))
    cuts: dict[str, list[float]] = {}
    for row in placed.where(holds).select("field", "value").orderBy("field", "value").collect():
        cuts.setdefault(row.field, []).append(row.value)
    return cuts


def _bin(value: str, cuts: list[float]) -> Column:
    """How many cuts lie below the value; TENTHS for null."""
    below = F.lit(0)
    for cut in cuts:
        below = below + (F.col(value) > F.lit(cut)).cast("int")
    return F.coalesce(below if cuts else F.when(F.col(value).isNotNull(), 0), F.lit(TENTHS))


def risk_feature_shift(spark: SparkSession, base_dir: str, baseline: str = "20260301") -> DataFrame:
    """Stability index of every risk field on every day but the baseline.

    Bins are the tenths of the baseline's values plus one for nulls. Half a row
    is added to each bin, so empty ones keep the index finite.
    """
    rows = risk_unpacked(spark, base_dir)
    fields = [c for c in rows.columns if c not in ("id", "dt")]
    first = risk_unpacked(spark, base_dir, baseline)
    cuts = tenth_cuts(first.unpivot([], fields, "field", "value").where(F.col("value").isNotNull()))
    bins = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(len(cuts.get(f, []))).alias("cuts"), _bin(f, cuts.get(f, [])).alias("bin"))
                     for f in fields])
    counted = rows.select("dt", F.inline(bins)).groupBy("field", "cuts", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(F.col("bin") == k) for k in range(TENTHS + 1)]).alias("bins"))
    base = counted.where(F.col("dt") == baseline).select("field", F.col("rows").alias("base_rows"), F.col("bins").alias("base_bins"))
    both = counted.where(F.col("dt") != baseline).join(F.broadcast(base), "field", "left")  # one row per field
    width = F.col("cuts") + 2
    used = F.concat(F.sequence(F.lit(0), F.col("cuts")), F.array(F.lit(TENTHS)))

    def share(bins: str, rows: str, k: Column) -> Column:
        return (F.coalesce(F.get(bins, k), F.lit(0)) + 0.5) / (F.coalesce(rows, F.lit(0)) + 0.5 * width)

    def term(k: Column) -> Column:
        p, q = share("base_bins", "base_rows", k), share("bins", "rows", k)
        return (q - p) * F.log(q / p)

    shift = F.aggregate(F.transform(used, term), F.lit(0.0), lambda a, x: a + x)
    return both.select("field", "dt", "rows", F.get("bins", F.lit(TENTHS)).alias("null_rows"), shift.alias("shift"))


# Reference SQL (DuckDB, tables as views).
RISK_FEATURE_SHIFT_SQL = f"""
WITH v AS (SELECT dt, field, value FROM ({RISK_UNPACKED_SQL}) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, dt))))),
s AS (SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS pos, count(*) OVER (PARTITION BY field) AS n
      FROM v WHERE dt = '20260301' AND value IS NOT NULL),
c AS (SELECT f.field, coalesce(list(DISTINCT s.value) FILTER (WHERE s.value IS NOT NULL), []) AS cuts
      FROM (SELECT DISTINCT field FROM v) f
      LEFT JOIN (SELECT * FROM s WHERE pos IN (SELECT (k * s.n + 9) // 10 FROM range(1, 10) t(k))) s USING (field) GROUP BY f.field),
b AS (SELECT dt, field, len(cuts) AS m, CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(cuts, lambda x: x < value)) END AS bin
      FROM v JOIN c USING (field)),
n AS (SELECT dt, field, bin, count(*) AS n FROM b GROUP BY ALL),
t AS (SELECT dt, field, m, count(*) AS rows, count(*) FILTER (WHERE bin = -1) AS null_rows FROM b GROUP BY ALL),
g AS (SELECT dt, field, m, rows, null_rows, unnest(range(-1, m + 1)) AS bin FROM t),
q AS (SELECT g.*, (coalesce(n.n, 0) + 0.5) / (rows + 0.5 * (m + 2)) AS share FROM g LEFT JOIN n USING (dt, field, bin))
SELECT q.field, q.dt, q.rows, q.null_rows, sum((q.share - p.share) * ln(q.share / p.share)) AS shift
FROM q JOIN q AS p ON p.dt = '20260301' AND q.field = p.field AND q.bin = p.bin WHERE q.dt <> '20260301'
GROUP BY q.field, q.dt, q.rows, q.null_rows
"""
